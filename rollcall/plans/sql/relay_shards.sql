-- Relay shard (of two) of every feed row whose top-level rsvp_id is an integer or digit text.
SELECT seq, CAST(id_text AS BIGINT) AS rsvp_id,
       CAST(((CAST(id_text AS BIGINT) % 2) + 2) % 2 AS INTEGER) AS shard
FROM (SELECT seq,
             CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                  THEN json_extract_string(value, '$.rsvp_id') END AS id_text
      FROM rsvp_feed)
WHERE regexp_full_match(id_text, '-?[0-9]+') AND TRY_CAST(id_text AS BIGINT) IS NOT NULL
