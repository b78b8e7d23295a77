"""Scalar expression builders. Each function takes Spark SQL expression strings and returns one.

Pass the result to ``selectExpr``, ``where`` or ``operators.columns.with_columns``. A SQL string is
sent to the JVM in a single call, which matters for tables with more than a hundred columns. No
expression depends on the session time zone or ANSI mode.
"""
