"""Whole jobs.  Each public job takes ``(spark, data_dir, ...)`` where
``data_dir`` holds the input tables as ``<table>.parquet``, and returns a
DataFrame; jobs that write take their output location as an argument or
create a fresh folder under the session's checkpoint folder."""
