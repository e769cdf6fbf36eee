"""Jobs and queries: each query takes (spark, data_dir) and returns a DataFrame."""
