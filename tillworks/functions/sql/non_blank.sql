nullif({{trim $1}}, '')
