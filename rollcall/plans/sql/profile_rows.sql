-- Each group's first profile from a usable lookup body (an object whose results hold one).
SELECT DISTINCT group_id,
       CAST(json_extract(j, '$.results[0].id') AS BIGINT) AS profile_id,
       json_extract_string(j, '$.results[0].name') AS name,
       CAST(json_extract(j, '$.results[0].created') AS BIGINT) AS created,
       json_extract_string(j, '$.results[0].country') AS country,
       json_extract_string(j, '$.results[0].city') AS city,
       CAST(json_extract(j, '$.results[0].lon') AS DOUBLE) AS lon,
       CAST(json_extract(j, '$.results[0].lat') AS DOUBLE) AS lat,
       CAST(json_extract(j, '$.results[0].category.id') AS BIGINT) AS category_id,
       json_extract_string(j, '$.results[0].category.name') AS category_name,
       json_transform(json_extract(j, '$.results[0].topics'),
                      '[{"id": "BIGINT", "name": "VARCHAR", "urlkey": "VARCHAR"}]') AS topics,
       CAST(json_extract(j, '$.results[0].members') AS BIGINT) AS members,
       CAST(json_extract(j, '$.results[0].rating') AS DOUBLE) AS rating,
       CAST(json_extract(j, '$.results[0].time') AS BIGINT) AS time
FROM (SELECT group_id,
             CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS j
      FROM group_profile_responses)
WHERE json_type(j, '$.results') = 'ARRAY' AND json_array_length(j, '$.results') > 0
