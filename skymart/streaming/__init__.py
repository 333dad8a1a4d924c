"""Structured Streaming versions of the visit load, the orders mart and the mailing statistics."""
