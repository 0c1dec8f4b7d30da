"""Structured Streaming cleaning and reports over landing claim files."""
