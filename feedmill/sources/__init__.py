"""I/O for data directories, delimited files, relational databases and scratch storage."""
