-- The stored event snapshot of the default run, rebuilt from the feed as the archive
-- Topic lists compare element by element, null names and urlkeys lowest.
-- stood at the run instant.
WITH versions AS (
  SELECT *, row_number() OVER (PARTITION BY rsvp_id ORDER BY arrival_ts DESC, seq DESC) AS rn
  FROM ({decoded_feed}) WHERE epoch_us(arrival_ts) <= 1715504400000 * 1000),
today AS (SELECT * FROM versions WHERE rn = 1 AND mtime >= 1715472000000),
d AS (
  SELECT DISTINCT group_id, group_name, group_city AS city, group_country AS country,
         group_lat || ',' || group_lon AS location, group_topics AS topics, event_id, event_name,
         coalesce(floor(event_time / 1000)::BIGINT * 1000, 3600000) AS event_time
  FROM today),
t AS (
  SELECT event_id, count(response) AS responses,
         count(*) FILTER (WHERE response = 'yes') AS responses_yes,
         count(*) FILTER (WHERE response = 'no') AS responses_no,
         CAST(sum(CASE WHEN response = 'yes' THEN guests ELSE 0 END) AS BIGINT) AS guests,
         CAST(sum(CASE WHEN response = 'yes' THEN guests + 1 ELSE 0 END) AS BIGINT) AS attendees
  FROM today GROUP BY 1),
s AS (
  SELECT d.event_id || '-1715504400000' AS key, d.event_id, d.event_name, d.event_time,
         d.group_name, d.city AS group_city, d.country AS group_country, d.location,
         d.topics AS group_topics, t.responses, t.responses_yes, t.responses_no, t.guests,
         t.attendees, CAST(1715504400000 AS BIGINT) AS date,
         row_number() OVER (PARTITION BY d.event_id
                            ORDER BY d.event_name DESC NULLS LAST, d.event_time DESC NULLS LAST,
                                     d.group_name DESC NULLS LAST, d.city DESC NULLS LAST,
                                     d.country DESC NULLS LAST, d.location DESC NULLS LAST,
                                     list_transform(d.topics, lambda t: struct_pack(n := t.topic_name IS NOT NULL, a := coalesce(t.topic_name, ''), u := t.urlkey IS NOT NULL, b := coalesce(t.urlkey, ''))) DESC) AS rn
  FROM d JOIN t USING (event_id))
SELECT * EXCLUDE (rn) FROM s WHERE rn = 1
