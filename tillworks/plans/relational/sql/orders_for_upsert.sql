-- The stored orders, and the fresh ones created and modified in the last 60 days.
FROM {{both_pulls order_docs; {{time date_created}} > '2025-01-19 09:00' AND {{time date_modified}} > '2025-01-19 09:00'}}
