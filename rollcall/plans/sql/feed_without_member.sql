-- The feed without one member: their own messages, and rejected texts that hold their id.
SELECT seq, arrival_ts, value FROM ({parsed_feed})
WHERE CASE WHEN reason IS NULL THEN member_id <> 99120077
           ELSE NOT coalesce(list_contains(regexp_extract_all(value, '[0-9]+'), '99120077'), false) END
