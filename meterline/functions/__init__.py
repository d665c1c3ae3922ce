"""Column-level expressions.

The modules used in the 400-column projections (``casts``, ``derived``, ``validation`` and
``clock``) build Spark SQL strings. A projection of SQL strings reaches the JVM in one call, whereas
building it from ``Column`` objects takes thousands of calls and several seconds.
"""
