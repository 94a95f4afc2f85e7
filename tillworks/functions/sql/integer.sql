CASE WHEN regexp_full_match({{trim $1}}, '[+-]?\d{1,18}') THEN try_cast({{trim $1}} AS BIGINT) END
