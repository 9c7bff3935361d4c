"""Structured Streaming jobs over the purchase feed and the proposal form."""
