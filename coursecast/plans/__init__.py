"""Jobs: functions of (spark, data_dir, ...) that read the platform tables and return a DataFrame."""
