"""API request planning: spec validation, date chunking, request building and refetch plans."""
