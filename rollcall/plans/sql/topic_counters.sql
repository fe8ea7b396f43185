-- Stored global trend counter per topic.
SELECT topic_name, CAST(sum(counter) AS BIGINT) AS counter, min(date) AS date
FROM ({trending_topic_windows}) GROUP BY topic_name
