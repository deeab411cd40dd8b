"""Structured Streaming jobs: continuous loads and continuously maintained results."""
