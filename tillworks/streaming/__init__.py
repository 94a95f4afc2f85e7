"""Structured Streaming jobs over webhook deliveries, monitor runs and order documents.

Most of these must handle arbitrarily late data, so a watermark could never evict state from Spark's state store.
They keep their state in warehouse tables instead, and commit it with each micro-batch's other writes. The
live system statistics can finalize their daily windows, so they use a watermark and the state store.
"""
