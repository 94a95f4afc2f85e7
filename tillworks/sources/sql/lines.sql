-- One row per element of a list, with its position.
SELECT *, unnest($2) AS line, generate_subscripts($2, 1)::INT AS line_no FROM $1
