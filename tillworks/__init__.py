"""Back-office Spark jobs for an online shop with one-off orders and subscriptions."""

__version__ = "0.1.0"
