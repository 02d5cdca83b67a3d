"""Structured Streaming jobs that update tables incrementally.

Each job takes a streaming DataFrame and an output directory, and returns the started query. Late
rows are never dropped, so there are no watermarks. The directory also holds the stream's
checkpoint: restarting a job with the same arguments resumes it without losing or duplicating rows.
"""
