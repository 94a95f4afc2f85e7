-- The first value of a name in URL-encoded text.
list_transform(
    list_filter(string_split(replace($1, '+', ' '), '&'), lambda pair: url_decode(split_part(pair, '=', 1)) = $2),
    lambda pair: url_decode(regexp_extract(pair, '(?s)=(.*)', 1)))[1]
