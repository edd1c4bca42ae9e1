"""Structured Streaming versions of the report jobs.

Each job reads files as they arrive in a folder, keeps its progress and state
in a checkpoint folder, and writes its results so that a restarted run (same
checkpoint) neither loses nor repeats input. Results are read back with the
matching ``read_*`` function.
"""
