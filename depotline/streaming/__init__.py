"""Structured Streaming jobs over landed files and the storefront access log."""
