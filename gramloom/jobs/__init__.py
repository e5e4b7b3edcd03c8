"""Batch jobs that publish their results to an output directory."""
