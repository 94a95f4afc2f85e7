CASE WHEN upper({{field $1}}) <> 'NULL' THEN {{field $1}} END
