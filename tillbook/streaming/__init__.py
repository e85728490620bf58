"""Structured Streaming jobs over the change feeds.

Events can arrive months late and must not be dropped, so these jobs use no watermarks. They
update previously published output instead, and their results do not depend on batch boundaries,
arrival order, duplicates or restarts.
"""
