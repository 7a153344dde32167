"""End-to-end batch jobs: screening runs, ingestion and backfills."""
