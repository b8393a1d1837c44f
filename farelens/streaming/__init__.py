"""Structured Streaming: decode arriving messages and score them per micro-batch."""
