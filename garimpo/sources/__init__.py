"""I/O for input tables, CSV exports, stored tables and scratch storage."""
