"""Column-level functions: scalar expressions and the aggregate registry."""
