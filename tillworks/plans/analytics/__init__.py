"""Audits, KPIs and forecasts over the full order and subscription history."""
