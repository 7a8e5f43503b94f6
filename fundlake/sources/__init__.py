"""Feed readers and table storage for any file system accessible to Spark."""
