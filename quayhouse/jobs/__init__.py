"""Built-in jobs that run on a data folder. Each takes `(spark, data_dir)` and returns a report DataFrame.

A data folder contains the inbox as `inbox_files.parquet` and the existing tables as `<table>.parquet`.
It is read-only: a load job branches a warehouse from it in the shared scratch folder, commits to that
branch, and builds its report from the tables it wrote.
"""
