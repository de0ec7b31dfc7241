"""Structured Streaming versions of the loader, parser, seen set, store and dashboard."""
