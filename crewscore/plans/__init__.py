"""Batch jobs that combine sources and operators and persist the results."""
