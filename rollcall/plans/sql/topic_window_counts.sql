-- Mentions per topic and 5-minute window sliding by 10 s, keyed by window end.
SELECT topic_name, (b + i) * 10000 AS date, count(*) AS counter
FROM (SELECT topic_name, time_ms // 10000 AS b, unnest(range(1, 31)) AS i
      FROM ({topic_mention_rows}))
GROUP BY ALL
