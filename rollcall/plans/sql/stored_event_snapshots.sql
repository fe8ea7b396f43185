-- One snapshot row per event: the greatest description, nulls lowest.
-- Topic lists compare element by element, null names and urlkeys lowest.
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (
        PARTITION BY key ORDER BY event_name DESC NULLS LAST, event_time DESC NULLS LAST,
        group_name DESC NULLS LAST, group_city DESC NULLS LAST, group_country DESC NULLS LAST,
        location DESC NULLS LAST, list_transform(group_topics, lambda t: struct_pack(n := t.topic_name IS NOT NULL, a := coalesce(t.topic_name, ''), u := t.urlkey IS NOT NULL, b := coalesce(t.urlkey, ''))) DESC) AS rn
      FROM ({event_snapshot_rows}))
WHERE rn = 1
