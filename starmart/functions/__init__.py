"""Column expressions shared by the jobs: row keys, integer division and turnover."""
