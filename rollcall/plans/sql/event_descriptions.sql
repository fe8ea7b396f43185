-- Distinct event descriptions, with their group's attributes, among today's archived RSVPs.
SELECT DISTINCT
       "group".group_id AS group_id, "group".group_name AS group_name,
       "group".group_city AS city, "group".group_country AS country,
       "group".group_lat || ',' || "group".group_lon AS location,
       coalesce("group".group_topics, []::STRUCT(topic_name VARCHAR, urlkey VARCHAR)[]) AS topics,
       event.event_id AS event_id, event.event_name AS event_name,
       coalesce(strftime(make_timestamp(floor(event.time / 1000)::BIGINT * 1000000),
                         '%Y-%m-%d %H:%M:%S'),
                '1970-01-01 01:00:00') AS event_time
FROM rsvp_index
WHERE mtime >= 1715472000000
