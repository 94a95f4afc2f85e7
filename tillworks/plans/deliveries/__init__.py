"""Webhook deliveries: their subjects, the shop actions they trigger, and their processing outcomes.

Deliveries with the same id are duplicates. Batch reports project the few result columns before deduplicating,
so request bodies are never shuffled.
"""
