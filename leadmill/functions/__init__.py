"""Row-level expression builders. Each function takes Spark SQL expression strings and returns one.

Pass the result to ``selectExpr`` or ``where``, or wrap it in ``pyspark.sql.functions.expr`` to get a
``Column``. It compiles to the same native Catalyst expressions as the ``Column`` API, but needs a
single JVM call rather than one per operator, which keeps wide plans fast to build.
"""
