"""The named jobs. Each is a DataFrame function over the tables it reads,
decorated with :func:`relata.sources.reads` so it also runs from a folder of
stored tables via ``job.from_tables(spark, tables_dir)``.

Next to a job whose result can be stated in plain SQL sits a top-level
``*_SQL`` constant: the same result written for DuckDB over the same tables,
used by the test suite as an independent oracle.
"""
