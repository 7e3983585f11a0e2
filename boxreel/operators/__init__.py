"""Domain-independent DataFrame operations: joins, ordering, validation and statistics."""
