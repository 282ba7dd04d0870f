"""Structured Streaming jobs: continuous ingest, a continuously rebuilt mart, the
audit log and keyed upserts, each restartable from its checkpoint."""
