-- Per rsvp_id: versions, distinct texts, first and last response, mtime range, reordering.
SELECT rsvp_id, count(*) AS versions, count(DISTINCT value) AS distinct_texts,
       arg_min(response, [epoch_us(arrival_ts), seq]) AS first_response,
       arg_max(response, [epoch_us(arrival_ts), seq]) AS last_response,
       min(mtime) AS min_mtime, max(mtime) AS max_mtime,
       arg_max(mtime, [epoch_us(arrival_ts), seq]) < max(mtime) AS reordered
FROM ({parsed_feed}) WHERE reason IS NULL
GROUP BY rsvp_id
