"""Structured Streaming jobs over the follow event feed."""
