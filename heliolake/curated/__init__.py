"""Silver and gold tables derived from the latest generation and weather records."""
