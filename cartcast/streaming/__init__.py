"""Structured Streaming jobs. Each resumes after a restart and applies every input row exactly once."""
