-- The run's stored group snapshot with profile members, rating and category.
SELECT s.*, p.members AS profile_members, p.rating, p.category_name
FROM ({stored_group_snapshots}) s LEFT JOIN ({profile_rows}) p USING (group_id)
