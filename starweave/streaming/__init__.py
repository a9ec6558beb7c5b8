"""Structured Streaming jobs that update tables as review or request files arrive."""
