"""End-to-end jobs. Each query function takes ``(spark, data_dir)``, where
``data_dir`` holds one Parquet file per table (``daily_sales.parquet``, ...),
and returns a DataFrame. Jobs that write tables do so under a fresh folder in
the session's shared checkpoint folder and return what they wrote.
"""
