-- Today's responses, guests and attendees per event id.
SELECT event.event_id AS event_id,
       count(response) AS responses,
       count(*) FILTER (WHERE response = 'yes') AS responses_yes,
       count(*) FILTER (WHERE response = 'no') AS responses_no,
       CAST(sum(CASE WHEN response = 'yes' THEN guests ELSE 0 END) AS BIGINT) AS guests,
       CAST(sum(CASE WHEN response = 'yes' THEN guests + 1 ELSE 0 END) AS BIGINT) AS attendees
FROM rsvp_index
WHERE mtime >= 1715472000000
GROUP BY 1
