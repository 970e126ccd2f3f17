"""starmart: validate order-entry extracts, load a sales star schema, and report on it with
Spark DataFrame jobs."""
