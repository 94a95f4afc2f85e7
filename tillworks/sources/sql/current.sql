-- The last fetch of each document.
SELECT * FROM $1 QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY id)
