"""Schemas, readers and writers of the feed, the log, the rejects and dimensions."""
