"""Structured Streaming jobs: the streaming producer, delivery and live tables."""
