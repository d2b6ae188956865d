"""Market tick analytics on Spark."""
