"""Structured Streaming jobs.

Each job takes its input and an output directory, processes all available data, and returns its cumulative
output. Checkpoints are stored in that directory, so a rerun resumes where the previous run stopped.
"""
