"""Output sinks: Parquet tables, report files, and outboxes for external API calls."""
