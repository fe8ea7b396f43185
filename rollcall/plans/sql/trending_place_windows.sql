-- Topic windows per country and location with more than five mentions.
SELECT country || '-' || topic_name AS key, country, location, topic_name,
       count(*) AS counter, (b + i) * 10000 AS date
FROM (SELECT topic_name, country, location, time_ms // 10000 AS b,
             unnest(range(1, 31)) AS i
      FROM ({place_mention_rows}))
GROUP BY ALL
HAVING count(*) > 5
