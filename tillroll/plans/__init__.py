"""End-to-end jobs that read input, apply operators, write tables and report metrics."""
