"""Derive CRM contact counters, fields and tags from shop events. Batch and streaming share the same rules."""
