"""Structured Streaming jobs over the landed feed, and the message-topic relay."""
