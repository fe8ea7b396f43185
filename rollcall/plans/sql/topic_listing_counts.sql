-- Per distinct (topic_name, urlkey) listed by any group: distinct groups and mentions.
SELECT t.topic_name AS topic_name, t.urlkey AS urlkey,
       count(DISTINCT group_id) AS groups, count(*) AS mentions
FROM (SELECT "group".group_id AS group_id, unnest("group".group_topics) AS t FROM rsvp_index)
GROUP BY 1, 2
