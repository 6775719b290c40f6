"""Structured Streaming form of the enforcement pipeline."""
