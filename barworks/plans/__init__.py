"""Runnable jobs: each ``job(spark, tables_dir)`` reads the stored tables of a
folder and returns the result DataFrame (lazily, without collecting it).

Where a job can be stated in SQL, its module also holds that statement as a
constant (``<NAME>_SQL``) over views named after the tables; the tests run it
on DuckDB and compare.
"""
