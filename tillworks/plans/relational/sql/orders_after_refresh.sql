FROM {{orders_for_refresh}} QUALIFY is_fresh = max(is_fresh) OVER (PARTITION BY id)
