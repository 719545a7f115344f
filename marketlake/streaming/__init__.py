"""Structured Streaming versions of the bronze landing and the silver/gold refresh."""
