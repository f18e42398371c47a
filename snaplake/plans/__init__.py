"""Jobs: the typed tables and catalog reports.  Every job takes
``(spark, base_dir)`` where ``base_dir`` holds the input Parquet tables."""
