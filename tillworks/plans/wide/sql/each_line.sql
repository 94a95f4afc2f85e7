-- One value per product line, in order.
coalesce(list_transform(line_items, lambda line: $1), [])
