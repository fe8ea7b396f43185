-- Archived (group, event) pairs whose group's usable event lookup does not list the event.
WITH usable AS (
  SELECT group_id, j FROM (
    SELECT group_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
    FROM group_event_responses)
  WHERE json_type(j, '$.results') = 'ARRAY'),
listed AS (
  SELECT group_id, unnest(json_transform(json_extract(j, '$.results'), '[{"id": "VARCHAR"}]')).id
           AS event_id
  FROM usable),
seen AS (SELECT DISTINCT "group".group_id AS group_id, event.event_id AS event_id FROM rsvp_index)
SELECT s.group_id, s.event_id FROM seen s
WHERE s.group_id IN (SELECT group_id FROM usable)
  AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.group_id = s.group_id AND l.event_id = s.event_id)
