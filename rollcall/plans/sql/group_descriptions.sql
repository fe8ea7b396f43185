-- Distinct group descriptions among today's archived RSVPs.
SELECT DISTINCT
       "group".group_id AS group_id, "group".group_name AS group_name,
       "group".group_city AS city, "group".group_country AS country,
       "group".group_lat || ',' || "group".group_lon AS location,
       coalesce("group".group_topics, []::STRUCT(topic_name VARCHAR, urlkey VARCHAR)[]) AS topics
FROM rsvp_index
WHERE mtime >= 1715472000000
