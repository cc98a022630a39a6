"""Scalar expressions, built as Spark SQL strings for `selectExpr`, `where` and `F.expr`.

A SQL string is parsed in one JVM call, whereas a `Column` tree takes several calls per operator.
That overhead adds up to seconds on tables with a hundred columns.
"""
