"""Readers, log parsers, sinks and replay tools."""
