"""Structured Streaming jobs that incrementally update tables as pages, logs and attempts arrive.

Each job takes streaming DataFrames and an output directory, and returns a `StreamJob`. Progress is
checkpointed in that directory, so a restarted job resumes exactly where it stopped.
"""
