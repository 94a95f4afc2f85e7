CASE WHEN regexp_full_match({{field $1}}, '\d{1,10}') THEN make_timestamp({{field $1}}::BIGINT * 1000000)
     ELSE {{time_field $1}} END
