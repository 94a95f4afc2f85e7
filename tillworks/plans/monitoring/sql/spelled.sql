coalesce(($1)::VARCHAR, 'None')
