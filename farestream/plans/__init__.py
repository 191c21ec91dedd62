"""Ready-made jobs over the trip tables; each takes ``(spark, data_dir)``."""
