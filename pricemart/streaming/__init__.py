"""Structured Streaming loads and monitors of the landed observation feed."""
