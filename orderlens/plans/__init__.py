"""Named analytics: each module pairs DataFrame functions with runners over a tables folder.

A runner takes ``(spark, tables_dir)``, reads the stored tables it needs and
returns the lazy result. Modules also hold reference SQL (DuckDB dialect)
that states the same result over the stored tables, used by the tests.
"""
