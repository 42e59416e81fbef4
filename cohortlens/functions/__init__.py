"""Counseling rules and other row-level logic, implemented as native Spark SQL expressions.

Every function takes and returns SQL expression strings. The results can be nested
and used in ``selectExpr``, ``where``, ``F.expr`` or a ``spark.sql`` statement.
"""
