"""I/O for input tables, streams, small files and the shared working directory."""
