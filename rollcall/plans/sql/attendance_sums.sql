-- Guests and attendees (guests + 1 for every response) per country, location, response, mtime.
SELECT coalesce(group_country, '') || '-' || CAST(mtime AS VARCHAR) AS key,
       coalesce(group_country, '') AS country,
       coalesce(group_lat, '') || ',' || coalesce(group_lon, '') AS location,
       response, CAST(sum(guests) AS BIGINT) AS guests,
       CAST(sum(guests + 1) AS BIGINT) AS attendees, mtime AS date
FROM ({decoded_feed})
GROUP BY ALL
