"""Structured Streaming jobs that incrementally update stored tables.

Order corrections arrive weeks late and duplicates arrive months apart, so these jobs set no
watermark: late rows are never dropped, and results do not depend on batch boundaries.
"""
