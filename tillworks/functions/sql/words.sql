regexp_extract_all($1, '[^\s\x0b\x{85}\p{Z}]+')
