"""Structured Streaming jobs over the transaction message feed."""
