-- Per group country and UTC hour of mtime: responses, yes, no and yes attendance.
SELECT coalesce("group".group_country, '') AS country, mtime - mtime % 3600000 AS hour,
       count(*) AS responses,
       count(*) FILTER (WHERE response = 'yes') AS responses_yes,
       count(*) FILTER (WHERE response = 'no') AS responses_no,
       CAST(sum(CASE WHEN response = 'yes' THEN guests + 1 ELSE 0 END) AS BIGINT) AS attendees
FROM rsvp_index GROUP BY 1, 2
