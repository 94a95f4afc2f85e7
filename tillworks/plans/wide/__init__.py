"""Denormalized wide tables: one 50-column row per order or subscription, with line items as parallel arrays."""
