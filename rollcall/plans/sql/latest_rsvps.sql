-- The archive: per rsvp_id the decoded row landed last by (arrival_ts, seq).
SELECT * EXCLUDE (seq, arrival_ts, rn)
FROM (SELECT *, row_number() OVER (PARTITION BY rsvp_id
                                   ORDER BY arrival_ts DESC, seq DESC) AS rn
      FROM ({decoded_feed}))
WHERE rn = 1
