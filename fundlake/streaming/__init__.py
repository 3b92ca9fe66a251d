"""Structured Streaming versions of the load and the reports.

Sources are file streams over landing or table folders; progress and
aggregation state live in a checkpoint folder on shared storage, so a
stopped query restarts where it left off without losing or repeating
input.
"""
