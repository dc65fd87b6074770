"""Reading raw sources and lookups, bronze ingestion, and table writers."""
