-- One row per listed topic of every decoded message, timed by arrival, with the group's place.
SELECT seq, CAST(position AS INTEGER) AS position, rsvp_id,
       coalesce(topic.topic_name, '') AS topic_name, (epoch_us(arrival_ts) // 1000) AS time_ms,
       coalesce(group_country, '') AS country,
       coalesce(group_lat, '') || ',' || coalesce(group_lon, '') AS location
FROM (SELECT seq, rsvp_id, arrival_ts, group_country, group_lat, group_lon,
             generate_subscripts(group_topics, 1) AS position, unnest(group_topics) AS topic
      FROM ({decoded_feed}))
