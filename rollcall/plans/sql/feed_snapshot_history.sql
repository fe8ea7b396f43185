-- Stored group snapshots rebuilt from the feed for the runs at 09:00 UTC on 2024-05-06 to
-- Topic lists compare element by element, null names and urlkeys lowest.
-- 2024-05-12: per run, the archive as of the run instant, then today's stored snapshot.
WITH runs AS (SELECT 1714986000000 + i * 86400000 AS run_ms FROM range(7) t(i)),
dec AS ({decoded_feed}),
versions AS (
  SELECT r.run_ms, d.*,
         row_number() OVER (PARTITION BY r.run_ms, d.rsvp_id
                            ORDER BY d.arrival_ts DESC, d.seq DESC) AS rn
  FROM runs r JOIN dec d ON epoch_us(d.arrival_ts) <= r.run_ms * 1000),
today AS (SELECT * FROM versions WHERE rn = 1 AND mtime >= run_ms - run_ms % 86400000),
d AS (
  SELECT DISTINCT run_ms, group_id, group_name, group_city AS city, group_country AS country,
         group_lat || ',' || group_lon AS location, group_topics AS topics
  FROM today),
t AS (
  SELECT run_ms, group_id, count(member_id) AS members, count(event_id) AS events,
         count(response) AS responses,
         count(*) FILTER (WHERE response = 'yes') AS responses_yes,
         count(*) FILTER (WHERE response = 'no') AS responses_no,
         CAST(sum(CASE WHEN response = 'yes' THEN guests ELSE 0 END) AS BIGINT) AS guests,
         CAST(sum(CASE WHEN response = 'yes' THEN guests + 1 ELSE 0 END) AS BIGINT) AS attendees
  FROM today GROUP BY 1, 2),
s AS (
  SELECT CAST(d.group_id AS VARCHAR) || '-' || CAST(d.run_ms AS VARCHAR) AS key, d.group_id,
         d.group_name, d.city AS group_city, d.country AS group_country, d.location,
         d.topics AS group_topics, t.members, t.events, t.responses, t.responses_yes,
         t.responses_no, t.guests, t.attendees, d.run_ms AS date,
         row_number() OVER (PARTITION BY d.run_ms, d.group_id
                            ORDER BY d.group_name DESC NULLS LAST, d.city DESC NULLS LAST,
                                     d.country DESC NULLS LAST, d.location DESC NULLS LAST,
                                     list_transform(d.topics, lambda t: struct_pack(n := t.topic_name IS NOT NULL, a := coalesce(t.topic_name, ''), u := t.urlkey IS NOT NULL, b := coalesce(t.urlkey, ''))) DESC) AS rn
  FROM d JOIN t USING (run_ms, group_id))
SELECT * EXCLUDE (rn) FROM s WHERE rn = 1
