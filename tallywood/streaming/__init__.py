"""Streaming updates to tables, reports and predictions.

Each stream stores its checkpoint and output under one folder. Restarting with the same folder
resumes the stream with exactly-once semantics, regardless of where it was interrupted.
"""
