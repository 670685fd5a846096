"""Statistical market models, fitted with Spark aggregations, MLlib, or NumPy on individual time series."""
