"""Business rules defined once as reusable column expressions, using only Spark built-ins."""
