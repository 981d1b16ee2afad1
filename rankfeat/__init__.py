"""rankfeat: feature engineering, profiling and ranking evaluation for hotel-search
impression logs, as composable Spark DataFrame operations."""

__version__ = "0.1.0"
