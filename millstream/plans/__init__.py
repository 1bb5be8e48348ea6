"""Batch jobs and reports over the bronze, silver and gold tables."""
