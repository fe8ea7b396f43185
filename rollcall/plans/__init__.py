"""Runnable jobs: each takes a Spark session and the folder holding the landed tables
(``<folder>/<table>.parquet``) and returns a DataFrame; jobs that write take an
``out_dir``."""
