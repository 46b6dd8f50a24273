"""Jobs that ingest files, maintain persisted tables and write reports."""
