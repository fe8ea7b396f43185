-- Each group's first page of at most twenty events, null when the body has no results array.
SELECT DISTINCT group_id,
       CASE WHEN json_type(j, '$.results') = 'ARRAY' THEN
         (json_transform(json_extract(j, '$.results'),
            '[{"id": "VARCHAR", "name": "VARCHAR", "created": "BIGINT", "duration": "BIGINT",
               "status": "VARCHAR", "rsvp_limit": "BIGINT", "yes_rsvp_count": "BIGINT",
               "maybe_rsvp_count": "BIGINT", "waitlist_count": "BIGINT", "time": "BIGINT"}]'))[1:20]
       END AS events
FROM (SELECT group_id,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
      FROM group_event_responses)
