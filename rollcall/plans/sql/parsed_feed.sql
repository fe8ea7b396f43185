-- Every feed row with its decoded columns and, when it cannot be decoded, the reason.
-- A required integer must be a JSON integer that fits a BIGINT; required text must be a
-- JSON string.
WITH t AS (
  SELECT seq, arrival_ts, value,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM rsvp_feed),
k AS (
  SELECT *,
    [json_type(j, '$.rsvp_id'), json_type(j, '$.guests'), json_type(j, '$.mtime'),
     json_type(j, '$.group.group_id'), json_type(j, '$.member.member_id')] AS int_kinds,
    [TRY_CAST(json_extract(j, '$.rsvp_id') AS BIGINT), TRY_CAST(json_extract(j, '$.guests') AS BIGINT),
     TRY_CAST(json_extract(j, '$.mtime') AS BIGINT), TRY_CAST(json_extract(j, '$.group.group_id') AS BIGINT),
     TRY_CAST(json_extract(j, '$.member.member_id') AS BIGINT)] AS int_values,
    [json_type(j, '$.response'), json_type(j, '$.visibility'), json_type(j, '$.event.event_id'),
     json_type(j, '$.group.group_name')] AS text_kinds
  FROM t)
SELECT seq, arrival_ts, value,
  CASE WHEN j IS NULL THEN 'malformed'
       WHEN list_bool_or(list_transform(int_kinds || text_kinds, lambda x: x IS NULL OR x = 'NULL'))
         THEN 'missing_field'
       WHEN list_bool_or(list_transform(int_kinds, lambda x: x NOT IN ('UBIGINT', 'BIGINT')))
         OR list_bool_or(list_transform(int_values, lambda x: x IS NULL))
         OR list_bool_or(list_transform(text_kinds, lambda x: x <> 'VARCHAR'))
         THEN 'bad_type'
  END AS reason,
  TRY_CAST(json_extract(j, '$.rsvp_id') AS BIGINT) AS rsvp_id,
  json_extract_string(j, '$.response') AS response,
  TRY_CAST(json_extract(j, '$.guests') AS BIGINT) AS guests,
  TRY_CAST(json_extract(j, '$.mtime') AS BIGINT) AS mtime,
  json_extract_string(j, '$.visibility') AS visibility,
  json_extract_string(j, '$.event.event_id') AS event_id,
  json_extract_string(j, '$.event.event_name') AS event_name,
  json_extract_string(j, '$.event.event_url') AS event_url,
  TRY_CAST(json_extract_string(j, '$.event.time') AS BIGINT) AS event_time,
  TRY_CAST(json_extract(j, '$.group.group_id') AS BIGINT) AS group_id,
  json_extract_string(j, '$.group.group_name') AS group_name,
  json_extract_string(j, '$.group.group_city') AS group_city,
  json_extract_string(j, '$.group.group_country') AS group_country,
  json_extract_string(j, '$.group.group_state') AS group_state,
  json_extract_string(j, '$.group.group_urlname') AS group_urlname,
  json_extract_string(j, '$.group.group_lat') AS group_lat,
  json_extract_string(j, '$.group.group_lon') AS group_lon,
  coalesce(json_transform(json_extract(j, '$.group.group_topics'),
                          '[{"topic_name": "VARCHAR", "urlkey": "VARCHAR"}]'),
           []::STRUCT(topic_name VARCHAR, urlkey VARCHAR)[]) AS group_topics,
  TRY_CAST(json_extract(j, '$.member.member_id') AS BIGINT) AS member_id,
  json_extract_string(j, '$.member.member_name') AS member_name,
  CASE WHEN json_type(j, '$.member.other_services') IN ('OBJECT', 'ARRAY')
       THEN CAST(json_extract(j, '$.member.other_services') AS VARCHAR)
       ELSE json_extract_string(j, '$.member.other_services') END AS other_services,
  json_extract_string(j, '$.member.photo') AS photo,
  TRY_CAST(json_extract_string(j, '$.venue.venue_id') AS BIGINT) AS venue_id,
  json_extract_string(j, '$.venue.venue_name') AS venue_name,
  json_extract_string(j, '$.venue.lat') AS venue_lat,
  json_extract_string(j, '$.venue.lon') AS venue_lon
FROM k
