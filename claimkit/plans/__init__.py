"""Layered builds: staged and clean claims, audits, incremental loads, publishing."""
