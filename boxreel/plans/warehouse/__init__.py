"""Jobs that load and maintain the warehouse."""
