-- Groups with more than one distinct description across the archive, and their names.
SELECT group_id, count(*) AS variants, list_sort(list_distinct(list(group_name))) AS names
FROM (SELECT DISTINCT "group".group_id AS group_id, "group".group_name AS group_name,
             "group".group_city AS city, "group".group_country AS country,
             "group".group_lat || ',' || "group".group_lon AS location,
             coalesce("group".group_topics, []::STRUCT(topic_name VARCHAR, urlkey VARCHAR)[]) AS topics
      FROM rsvp_index)
GROUP BY group_id
HAVING count(*) > 1
