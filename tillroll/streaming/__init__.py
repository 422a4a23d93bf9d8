"""Structured Streaming versions of landing, routing and the live figures."""
