"""Storage for intermediate results and persisted tables, on a file system shared by all executors."""
