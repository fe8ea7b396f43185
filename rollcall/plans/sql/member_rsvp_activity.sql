-- Per member: RSVPs, yes replies, distinct groups and events, first and last mtime.
SELECT member.member_id AS member_id, count(*) AS rsvps,
       count(*) FILTER (WHERE response = 'yes') AS yes,
       count(DISTINCT "group".group_id) AS groups, count(DISTINCT event.event_id) AS events,
       min(mtime) AS first_mtime, max(mtime) AS last_mtime
FROM rsvp_index GROUP BY 1
