-- The trimmed text if it is a decimal number below 10^12 in size.
CASE WHEN regexp_full_match({{trim $1}}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
      AND abs(try_cast({{trim $1}} AS DOUBLE)) < 1e12 THEN {{trim $1}} END
