"""Sources: readers for CSV, JSON, gzip, ZIP and HTML inputs."""
