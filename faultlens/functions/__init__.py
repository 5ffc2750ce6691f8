"""Column expression helpers that take and return columns and never trigger a Spark job."""
