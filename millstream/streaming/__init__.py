"""Structured Streaming jobs over the machine event topic and the bronze table."""
