"""Multi-step plans: ingest and merge jobs, batched request answering, periods."""
