"""Raw table schemas, scans, CSV ingest and publishing sinks."""
