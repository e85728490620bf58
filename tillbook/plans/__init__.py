"""Batch jobs that load and maintain the snapshot, history and closing tables."""
