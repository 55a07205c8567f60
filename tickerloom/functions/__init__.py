"""Column expressions that return null on invalid data where Spark's ANSI mode would raise."""
