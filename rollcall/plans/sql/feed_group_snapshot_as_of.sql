-- The stored group snapshot of the default run (2024-05-12 09:00 UTC), rebuilt from the feed.
SELECT * FROM ({feed_snapshot_history}) WHERE date = 1715504400000
