"""Batch jobs that take tables or locations as input, write their output, and report the outcome."""
