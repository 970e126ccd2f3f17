"""Generic DataFrame operators: constraint checks, dense keys and member merging, subtotals,
hierarchy walks, change capture and column profiles."""
