"""Named queries and jobs. Every public function takes ``(spark, data_dir, ...)``, where
``data_dir`` holds the line tables as ``<name>.parquet``, and returns a DataFrame."""
