-- Every undecodable feed row, unchanged, with the reason.
SELECT seq, arrival_ts, value, reason FROM ({parsed_feed}) WHERE reason IS NOT NULL
