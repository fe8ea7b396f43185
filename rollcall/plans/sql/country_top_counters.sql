-- The five topics with the highest stored counter per country, ties by name.
SELECT country, CAST(rank AS INTEGER) AS rank, topic_name, counter
FROM (SELECT *, row_number() OVER (PARTITION BY country ORDER BY counter DESC, topic_name) AS rank
      FROM ({country_topic_counters}))
WHERE rank <= 5
