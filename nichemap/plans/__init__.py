"""Batch jobs that read input directories, compose operators and write an output directory."""
