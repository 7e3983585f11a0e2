"""Jobs that run data quality checks on a delivery before it is loaded."""
