-- Per-country trend counters over the windows closed by the greatest arrival.
SELECT country || '-' || topic_name AS key, country,
       arg_min(location, (date, location)) AS location, topic_name,
       CAST(sum(counter) AS BIGINT) AS counter, min(date) AS date
FROM ({closed_place_windows}) GROUP BY country, topic_name
