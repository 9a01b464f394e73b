"""Restartable file-stream jobs: idempotent per-batch sinks, merge on read and snapshot compaction."""
