"""End-to-end jobs that read a panel, compose operators and write the result."""
