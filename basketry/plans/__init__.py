"""End-to-end batch jobs: ingestion, model builds, sampling, delivery loads and the daily run."""
