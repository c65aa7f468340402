"""Machine learning models, fitted with Spark ML or DataFrame aggregations."""
