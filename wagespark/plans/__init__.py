"""Jobs over a folder of survey tables; each takes ``(spark, data_dir)``."""
