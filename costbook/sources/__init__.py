"""Readers for raw exports and landed payloads, and sinks for stored tables."""
