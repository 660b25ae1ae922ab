"""Named jobs over a folder of landed tables.

Every public function here takes ``(spark, tables_dir)`` plus keyword
parameters, reads the tables it needs from ``tables_dir`` and returns a lazy
DataFrame. Jobs that maintain stored tables write them under a run folder in
the cluster's shared checkpoint folder. Where a job's result can be stated
in plain SQL, a ``*_SQL`` constant beside it says what it returns, written
for DuckDB over the same tables registered as views under their names.
"""
