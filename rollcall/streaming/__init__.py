"""Structured Streaming jobs over the time-clock feed: live reports, late
record quarantine, resent-copy removal and incremental fact loading."""
