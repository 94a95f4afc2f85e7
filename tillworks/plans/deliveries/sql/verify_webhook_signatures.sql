-- The two constants are the example key, padded to 64 bytes and masked with 0x5c and with 0x36.
SELECT DISTINCT delivery_id, route,
    CASE WHEN coalesce(signature, '') = '' THEN 'missing'
         WHEN signature = to_base64(unhex(sha256(unhex('39243d312c3039712f393f2e3928' || repeat('5c', 50))
             || unhex(sha256(unhex('534e575b465a531b455355445342' || repeat('36', 50)) || encode(coalesce(body, '')))))))
             THEN 'valid'
         ELSE 'invalid' END AS verdict
FROM webhook_deliveries
