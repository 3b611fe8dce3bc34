"""Structured Streaming models kept current as landed files arrive."""
