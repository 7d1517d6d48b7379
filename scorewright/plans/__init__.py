"""Named queries over a directory of the standard tables.

Every query takes ``(spark, sf_dir)``, where ``sf_dir`` is that directory, and returns a DataFrame.
For queries expressible in SQL, the matching ``*_sql`` module holds the DuckDB reference query.
"""
