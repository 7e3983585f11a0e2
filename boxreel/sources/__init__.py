"""Readers and writers for table directories, workbooks, CSV dialects, databases and the catalog."""
