"""Read input tables and files, and write results."""
