"""Log ingestion: archiving, parsing, validating and routing raw app logs."""
