-- Stored trend counter per country and topic; location and date from the least (date, location).
SELECT country || '-' || topic_name AS key, country,
       arg_min(location, (date, location)) AS location, topic_name,
       CAST(sum(counter) AS BIGINT) AS counter, min(date) AS date
FROM ({trending_place_windows}) GROUP BY country, topic_name
