"""Readers for landing zone data: shop documents, CSV exports, provider responses and events."""
