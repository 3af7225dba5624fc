"""Multi-step jobs: hourly load, daily jobs, ingest and the incremental pass."""
