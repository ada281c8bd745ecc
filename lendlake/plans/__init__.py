"""The package's jobs and reports, each a function of (spark, data_dir)."""
