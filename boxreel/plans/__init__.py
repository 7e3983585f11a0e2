"""Job definitions. Each takes a SparkSession and folder paths, and returns its main result as a DataFrame."""
