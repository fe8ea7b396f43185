-- Events whose headcount reached the least limit that lookups give for them.
WITH listed AS (
  SELECT unnest(json_extract(body, '$.results[*]')) AS e
  FROM (SELECT CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS body FROM group_event_responses)
  WHERE json_type(body, '$.results') = 'ARRAY'),
limits AS (
  SELECT json_extract_string(e, '$.id') AS event_id, min(TRY_CAST(json_extract(e, '$.rsvp_limit') AS BIGINT)) AS rsvp_limit
  FROM listed
  WHERE json_type(e, '$.rsvp_limit') IN ('UBIGINT', 'BIGINT') AND TRY_CAST(json_extract(e, '$.rsvp_limit') AS BIGINT) > 0
  GROUP BY 1),
steps AS (
  SELECT *, headcount >= rsvp_limit AND headcount - change < rsvp_limit AS filled
  FROM ({headcount_changes}) JOIN limits USING (event_id))
SELECT event_id, rsvp_limit, min(arrival_ts) FILTER (filled) AS first_full, count(*) FILTER (filled) AS times_full,
       arg_max(headcount, (arrival_ts, seq)) AS headcount, arg_max(headcount, (arrival_ts, seq)) >= rsvp_limit AS still_full
FROM steps GROUP BY event_id, rsvp_limit HAVING bool_or(filled)
