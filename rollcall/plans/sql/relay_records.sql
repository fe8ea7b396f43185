-- Records the relay publishes: every feed row with an RSVP id, text unchanged, no key.
SELECT s.seq, 'TOPIC_RSVPS' AS topic, CAST(NULL AS VARCHAR) AS key, f.value, s.shard
FROM ({relay_shards}) s JOIN rsvp_feed f USING (seq)
