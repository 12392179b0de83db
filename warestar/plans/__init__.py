"""Jobs over the staged tables. Each public query takes ``(spark, data_dir)`` and returns a DataFrame."""
