-- The stored orders, and the fresh ones of the last 30 days.
FROM {{both_pulls order_docs; {{time date_created}} > '2025-02-18 09:00'}}
