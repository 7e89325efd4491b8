"""Structured Streaming versions of the reply, change and comment jobs."""
