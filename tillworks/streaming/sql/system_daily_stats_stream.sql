FROM {{system_daily_stats}}
