sha256(lower({{trim coalesce({{member billing.$1}}, '')}}))
