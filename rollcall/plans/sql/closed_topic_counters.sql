-- Global trend counters over the windows closed by the greatest arrival.
SELECT topic_name, CAST(sum(counter) AS BIGINT) AS counter, min(date) AS date
FROM ({closed_topic_windows}) GROUP BY topic_name
