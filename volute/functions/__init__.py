"""Builders of Spark SQL expression strings for ``selectExpr``, ``where`` and ``expr``.

Most transformations repeat an expression for each of twenty sensors. A SQL string needs one JVM call per column,
whereas the same expression built from ``Column`` objects needs dozens. ``vectors`` contains the helpers for the few
transformations that run in NumPy.
"""
