-- The payload lines of one route's deliveries with a contact, with the labels of their product.
SELECT delivery_id, received_at, contact_id, field_values, tag_ids, line_no, category, family, discounted,
    trunc({{amount_or_zero line ->> 'quantity'}})::BIGINT AS quantity,
    list_contains(line ->> '$.meta_data[*].key', '_bump_purchase') AS bump,
    list_contains(line ->> '$.meta_data[*].key', '_fkcart_upsell') AS upsell
FROM {{lines {{contact_deliveries}}; json_extract(object, '$.line_items[*]')}}
LEFT JOIN {{classify_catalog}} ON product_id = {{integer line ->> 'product_id'}}
WHERE route = '$1'
