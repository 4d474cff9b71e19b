"""Structured Streaming loads of the lake: current-lake upsert, fact append and
hourly volume, all restartable from their checkpoints."""
