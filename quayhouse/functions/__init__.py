"""SQL expression builders that parse document text into typed values.

Each function takes and returns Spark SQL strings, for use in `selectExpr`, `where`, `expr` or `spark.sql`.
A load projects hundreds of columns, and SQL strings are planned in one JVM call, whereas `Column` objects
need one call per expression node. No expression raises on invalid input, with or without ANSI mode.
"""
