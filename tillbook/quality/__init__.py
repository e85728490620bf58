"""Validation, maintenance and audits for the feeds and their downstream tables."""
