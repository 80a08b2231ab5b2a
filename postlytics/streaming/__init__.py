"""Streaming analyses that update incrementally as tweet files arrive."""
