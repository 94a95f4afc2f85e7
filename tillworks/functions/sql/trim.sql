-- The text without leading and trailing Unicode white space.
regexp_replace($1, '^[\s\x0b\x{85}\p{Z}]+|[\s\x0b\x{85}\p{Z}]+$', '', 'g')
