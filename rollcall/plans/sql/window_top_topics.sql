-- The ten most mentioned topics per window end, ties by name.
SELECT date, CAST(rank AS INTEGER) AS rank, topic_name, counter
FROM (SELECT *, row_number() OVER (PARTITION BY date ORDER BY counter DESC, topic_name) AS rank
      FROM ({topic_window_counts}))
WHERE rank <= 10
