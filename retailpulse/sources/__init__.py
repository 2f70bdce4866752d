"""Table readers, ingest and writers."""
