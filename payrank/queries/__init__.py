"""Predefined queries that run each job and report with default settings, as `query(spark, data_dir)`.

`data_dir` contains the input tables as `<table>.parquet`. Queries that write output use a new directory
under `spark.checkpoint.dir`; to choose the directory or the settings, use `payrank.plans` or the CLI.
Where a result can be expressed in SQL, a `<query>.sql` file next to the code provides a DuckDB reference
implementation, and the tests check that both return the same result.
"""
