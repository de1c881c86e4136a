"""Column expressions for parsing dirty text. All use built-in Spark functions and never raise on invalid data."""
