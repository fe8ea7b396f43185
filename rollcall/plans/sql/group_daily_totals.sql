-- Group totals per UTC day of modification over the whole archive.
SELECT "group".group_id AS group_id,
       CAST(make_timestamp(mtime * 1000) AS DATE) AS day,
       count(member.member_id) AS members, count(event.event_id) AS events,
       count(response) AS responses,
       count(*) FILTER (WHERE response = 'yes') AS responses_yes,
       count(*) FILTER (WHERE response = 'no') AS responses_no,
       CAST(sum(CASE WHEN response = 'yes' THEN guests ELSE 0 END) AS BIGINT) AS guests,
       CAST(sum(CASE WHEN response = 'yes' THEN guests + 1 ELSE 0 END) AS BIGINT) AS attendees
FROM rsvp_index
GROUP BY 1, 2
