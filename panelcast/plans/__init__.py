"""End-to-end jobs.  Each public function takes ``(spark, tables_dir)``, where
``tables_dir`` holds the input tables as ``<name>.parquet``, and returns the
job's result as a DataFrame."""
