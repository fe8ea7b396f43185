-- Each change of an event's headcount: yes replies with their guests, by the last version landed.
WITH versions AS (
  SELECT seq, arrival_ts, event_id, CASE WHEN response = 'yes' THEN guests + 1 ELSE 0 END AS heads,
         lag(event_id) OVER w AS old_event, lag(CASE WHEN response = 'yes' THEN guests + 1 ELSE 0 END) OVER w AS old_heads
  FROM ({decoded_feed}) WINDOW w AS (PARTITION BY rsvp_id ORDER BY arrival_ts, seq)),
changes AS (
  SELECT event_id, seq, arrival_ts, CAST(sum(heads) AS BIGINT) AS change
  FROM (SELECT event_id, seq, arrival_ts, heads FROM versions
        UNION ALL SELECT old_event, seq, arrival_ts, -old_heads FROM versions WHERE old_event IS NOT NULL)
  GROUP BY ALL HAVING sum(heads) <> 0)
SELECT *, CAST(sum(change) OVER (PARTITION BY event_id ORDER BY arrival_ts, seq) AS BIGINT) AS headcount FROM changes
