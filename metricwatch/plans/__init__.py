"""End-to-end jobs over named tables; each job function takes ``(spark, data_dir)``."""
