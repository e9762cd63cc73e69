"""I/O for input tables, CSV exports, job outputs and shared scratch storage."""
