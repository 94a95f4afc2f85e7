-- Each delivery once, with its payload as a JSON object or as form text.
SELECT *,
    CASE WHEN contains(content_type, 'application/json') AND len(json_keys({{json_object body}})) > 0
         THEN body::JSON END AS object,
    CASE WHEN contains(content_type, 'application/json') THEN NULL
         WHEN contains(content_type, 'application/x-www-form-urlencoded') THEN nullif(body, '') END AS form,
    object IS NOT NULL OR form IS NOT NULL AS has_payload
FROM (SELECT DISTINCT ON (delivery_id) * FROM webhook_deliveries)
