"""Structured Streaming jobs over arriving uploads.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it stopped, and writes its output either through the exactly-once file
sink or idempotently per micro-batch id, so a replayed batch replaces its own
output instead of adding to it.
"""
