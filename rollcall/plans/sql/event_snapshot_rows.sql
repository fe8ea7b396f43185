-- Each distinct event description of today joined to its event's totals.
WITH today AS (SELECT * FROM rsvp_index WHERE mtime >= 1715472000000),
d AS (
  SELECT DISTINCT "group".group_id AS group_id, "group".group_name AS group_name,
         "group".group_city AS city, "group".group_country AS country,
         "group".group_lat || ',' || "group".group_lon AS location,
         coalesce("group".group_topics, []::STRUCT(topic_name VARCHAR, urlkey VARCHAR)[]) AS topics,
         event.event_id AS event_id, event.event_name AS event_name,
         coalesce(floor(event.time / 1000)::BIGINT * 1000, 3600000) AS event_time
  FROM today),
t AS (
  SELECT event.event_id AS event_id, count(response) AS responses,
         count(*) FILTER (WHERE response = 'yes') AS responses_yes,
         count(*) FILTER (WHERE response = 'no') AS responses_no,
         CAST(sum(CASE WHEN response = 'yes' THEN guests ELSE 0 END) AS BIGINT) AS guests,
         CAST(sum(CASE WHEN response = 'yes' THEN guests + 1 ELSE 0 END) AS BIGINT) AS attendees
  FROM today GROUP BY 1)
SELECT d.event_id || '-1715504400000' AS key, d.event_id, d.event_name, d.event_time,
       d.group_name, d.city AS group_city, d.country AS group_country, d.location,
       d.topics AS group_topics, t.responses, t.responses_yes, t.responses_no, t.guests,
       t.attendees, CAST(1715504400000 AS BIGINT) AS date
FROM d JOIN t USING (event_id)
