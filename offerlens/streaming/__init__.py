"""Structured Streaming jobs: continuous ingestion of landed poll files and
incrementally maintained poll counts, hourly occupancy, daily rollup and
clearing prices, all restartable from their checkpoints."""
