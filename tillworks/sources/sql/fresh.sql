-- The last fetch of each document in the latest pull.
SELECT * FROM $1 WHERE fetched_at >= '2025-03-17' QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY id)
