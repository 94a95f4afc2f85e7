date_trunc('day', $1 - INTERVAL 9 HOUR)::TIMESTAMP + INTERVAL 9 HOUR
