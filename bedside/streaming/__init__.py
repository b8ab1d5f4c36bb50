"""Structured Streaming export: the batch transforms run on each micro-batch."""
