"""Jobs by domain. Each takes a SparkSession and a source data directory and returns a DataFrame."""
