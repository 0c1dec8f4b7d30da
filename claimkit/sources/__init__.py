"""Readers for landed claim tables and raw broker CSV lines."""
