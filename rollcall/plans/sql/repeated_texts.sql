-- Texts landed more than once, with the first and last landing by (arrival_ts, seq).
SELECT value, count(*) AS copies,
       arg_min(seq, [epoch_us(arrival_ts), seq]) AS first_seq,
       arg_max(seq, [epoch_us(arrival_ts), seq]) AS last_seq
FROM rsvp_feed
GROUP BY value
HAVING count(*) > 1
