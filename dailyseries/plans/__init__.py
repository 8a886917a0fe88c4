"""The jobs. Each module offers DataFrame-to-DataFrame transforms and, for each
report, a ``*_job(spark, data_dir)`` that reads the landed tables from
``data_dir`` and returns the report as a DataFrame."""
