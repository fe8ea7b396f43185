-- Quarantined feed messages per UTC hour of arrival and reason.
SELECT (epoch_us(arrival_ts) // 1000) - (epoch_us(arrival_ts) // 1000) % 3600000 AS hour,
       reason, count(*) AS messages
FROM ({parsed_feed}) WHERE reason IS NOT NULL
GROUP BY 1, 2
