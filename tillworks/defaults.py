"""Default timestamps for the built-in queries. Jobs take timestamps as arguments and never read the system clock."""

from datetime import datetime

AS_OF = datetime(2025, 3, 20, 9, 0)
"""Reference time of the run. Lookback windows, invoice periods and reports are calculated back from it."""

PULL_START = datetime(2025, 3, 17)
"""Start of the latest pull (inclusive). Documents fetched before this time were loaded by earlier runs."""
