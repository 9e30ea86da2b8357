"""Structured Streaming jobs that update stored tables as files arrive in an inbox folder."""
