"""Jobs that move data between files, databases and staging tables."""
