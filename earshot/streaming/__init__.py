"""Structured Streaming jobs that incrementally update tables as new play files arrive.

Results are independent of arrival order and micro-batch boundaries. Each job stores its checkpoint
and tables under one output directory, and resumes when restarted with the same directory.
"""
