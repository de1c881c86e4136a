"""Structured Streaming jobs that incrementally update stored tables as transaction files arrive."""
