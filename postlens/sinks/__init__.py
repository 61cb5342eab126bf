"""Table maintenance and file writers."""
