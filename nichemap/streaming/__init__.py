"""Structured Streaming jobs that incrementally update the outputs of the batch jobs."""
