CASE WHEN regexp_full_match({{field_entry 21}}.value, '\d{1,18}') THEN {{field_entry 21}}.value::BIGINT ELSE 0 END
