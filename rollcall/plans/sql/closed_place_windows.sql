-- Per-country trending windows that have closed by the greatest arrival in the feed.
SELECT * FROM ({trending_place_windows})
WHERE date <= (SELECT max(epoch_us(arrival_ts) // 1000) FROM rsvp_feed)
