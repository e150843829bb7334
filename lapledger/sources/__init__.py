"""Table definitions, file I/O and database I/O."""
