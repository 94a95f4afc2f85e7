-- The sum of one member over a list of structs.
coalesce(list_sum(list_transform($1, lambda part: {{amount part.$2}})), 0)::DECIMAL(18, 2)
