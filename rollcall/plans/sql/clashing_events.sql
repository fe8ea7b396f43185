-- Events a member said yes to that overlap others of the same member, each pair compared.
WITH usable AS (
  SELECT group_id, j FROM (
    SELECT group_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
    FROM group_event_responses)
  WHERE json_type(j, '$.results') = 'ARRAY'),
listed AS (
  SELECT group_id, i, json_extract(j, '$.results[' || i || ']') AS e
  FROM usable, LATERAL (SELECT unnest(range(CAST(json_array_length(j, '$.results') AS BIGINT))) AS i)),
first AS (
  SELECT group_id, json_extract_string(e, '$.id') AS event_id, arg_min(e, i) AS e
  FROM listed GROUP BY ALL),
spans AS (
  SELECT group_id, event_id, CAST(json_extract(e, '$.time') AS BIGINT) AS start_ms,
         CAST(json_extract(e, '$.time') AS BIGINT) + CAST(json_extract(e, '$.duration') AS BIGINT) AS end_ms
  FROM first
  WHERE json_type(e, '$.time') IN ('BIGINT', 'UBIGINT') AND json_type(e, '$.duration') IN ('BIGINT', 'UBIGINT')),
held AS (
  SELECT DISTINCT member.member_id AS member_id, s.*
  FROM rsvp_index r JOIN spans s ON s.group_id = r."group".group_id AND s.event_id = r.event.event_id
  WHERE response = 'yes' AND end_ms > start_ms)
SELECT a.member_id, a.group_id, a.event_id, a.start_ms, a.end_ms, count(*) AS clashes
FROM held a JOIN held b ON a.member_id = b.member_id AND (a.group_id, a.event_id) <> (b.group_id, b.event_id)
  AND a.start_ms < b.end_ms AND b.start_ms < a.end_ms
GROUP BY ALL
