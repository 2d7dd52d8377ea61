"""Built-in reports. Each function takes a SparkSession and a data directory and returns a DataFrame."""
