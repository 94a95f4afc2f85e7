SELECT delivery_id, route, received_at, outcome AS fault, content_type, query_string, body
FROM {{deliveries}} JOIN {{webhook_router_stream}} USING (delivery_id, route)
WHERE outcome IN ('unknown_route', 'invalid_payload')
