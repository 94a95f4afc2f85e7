SELECT DISTINCT alert_type, severity, group_count AS alerts FROM {{open_alerts_ranked}}
