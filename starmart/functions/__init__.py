"""Column expressions.

Each function takes column names or SQL expressions as strings and returns a `Column` that uses only
Spark built-ins, so it stays within whole-stage code generation. The library writes expressions as SQL
throughout because each needs just one JVM call, whereas chained `Column` methods make several calls
per operation. The SQL strings always come from code, never from data.
"""
