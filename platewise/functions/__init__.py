"""Row-level SQL expression builders.

Each function takes and returns Spark SQL strings for use in ``selectExpr``, ``where`` or ``F.expr``. Tables here have
up to a hundred columns, and SQL strings reach the JVM in one Py4J call, whereas ``Column`` objects need thousands.
"""
