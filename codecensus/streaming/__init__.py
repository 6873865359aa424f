"""Structured Streaming jobs over exports that arrive as files.

Each job reads a folder of export files as a stream, keeps its progress
and state in a checkpoint folder, and writes through an exactly-once sink:
the file sink's log for appends, or an idempotent per-batch overwrite for
results that are recomputed from state.  Restarting a job with the same
checkpoint resumes where it stopped.
"""
