-- Per usable event page: events listed, upcoming, yes replies and the next upcoming time.
SELECT group_id, CAST(len(events) AS INTEGER) AS events_listed,
       len(list_filter(events, lambda e: e.status = 'upcoming')) AS upcoming,
       CAST(coalesce(list_sum(list_transform(events, lambda e: coalesce(e.yes_rsvp_count, 0))), 0)
            AS BIGINT) AS yes_rsvps,
       list_min(list_transform(list_filter(events, lambda e: e.status = 'upcoming'
                                                     AND e.time IS NOT NULL),
                               lambda e: e.time)) AS next_time
FROM ({event_page_rows})
WHERE events IS NOT NULL
