"""Batch jobs. Each takes its inputs and an output directory, and commits its results there."""
