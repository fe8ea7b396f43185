-- Profiles with their group's first page of events nested.
SELECT p.*, e.events FROM ({profile_rows}) p LEFT JOIN ({event_page_rows}) e USING (group_id)
