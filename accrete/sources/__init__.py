"""Raw inputs, table storage and file system utilities."""
