-- Each unbroken run of equal descriptions of a group, by modification time.
WITH versions AS (
  SELECT group_id, mtime, group_name, group_city, group_country, group_lat || ',' || group_lon AS location, group_topics
  FROM ({decoded_feed})
  QUALIFY row_number() OVER (PARTITION BY group_id, mtime ORDER BY arrival_ts, seq) = 1),
described AS (
  SELECT *, {'n': group_name, 'c': group_city, 'k': group_country, 'l': location, 't': group_topics} AS description FROM versions),
starts AS (
  SELECT * FROM described
  WINDOW w AS (PARTITION BY group_id ORDER BY mtime)
  QUALIFY row_number() OVER w = 1 OR description IS DISTINCT FROM lag(description) OVER w)
SELECT group_id, group_name, group_city, group_country, location, group_topics, mtime AS valid_from,
       lead(mtime) OVER (PARTITION BY group_id ORDER BY mtime) AS valid_to
FROM starts
