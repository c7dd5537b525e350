"""Structured Streaming jobs over the feed, the topic and producer callbacks."""
