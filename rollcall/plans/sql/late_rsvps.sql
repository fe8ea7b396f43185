-- Decoded rows that landed more than five minutes after their modification time.
SELECT seq, rsvp_id, mtime, (epoch_us(arrival_ts) // 1000) AS arrival_ms,
       (epoch_us(arrival_ts) // 1000) - mtime AS lag_ms
FROM ({decoded_feed})
WHERE (epoch_us(arrival_ts) // 1000) - mtime > 300000
