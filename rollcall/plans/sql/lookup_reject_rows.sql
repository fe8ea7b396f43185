-- Lookup bodies that give no usable profile or event list, with the reason.
SELECT DISTINCT * FROM (
  SELECT 'profile' AS source, group_id,
         CASE WHEN j IS NULL THEN 'malformed'
              WHEN coalesce(json_type(j, '$.results'), '') <> 'ARRAY' THEN 'no_results'
              WHEN json_array_length(j, '$.results') = 0 THEN 'empty_results' END AS reason,
         body
  FROM (SELECT group_id, body,
               CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
        FROM group_profile_responses)
  UNION ALL
  SELECT 'events' AS source, group_id,
         CASE WHEN j IS NULL THEN 'malformed'
              WHEN coalesce(json_type(j, '$.results'), '') <> 'ARRAY' THEN 'no_results' END AS reason,
         body
  FROM (SELECT group_id, body,
               CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
        FROM group_event_responses))
WHERE reason IS NOT NULL
