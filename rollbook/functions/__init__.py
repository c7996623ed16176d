"""Builders for scalar Spark SQL expression strings.

Each function takes SQL expressions, usually column names, and returns an expression for
``selectExpr``, ``where`` or ``F.expr``. They use only built-in functions, so rows stay in the JVM.
"""
