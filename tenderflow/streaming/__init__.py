"""Structured Streaming jobs over the message feed and the landing directory.

Each job stores its checkpoint in its output directory and can be stopped and restarted at any time.
None uses a watermark: versions arrive days late and out of order, and must never be dropped.
"""
