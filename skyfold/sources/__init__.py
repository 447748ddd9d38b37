"""Readers for the delivered tables and ingest of saved service answers."""
