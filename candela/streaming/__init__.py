"""Structured Streaming versions of the tick rollups (daily bars, live quotes)."""
