-- One attendance row per country-mtime key: the greatest (location, response).
SELECT key, country, location, response, guests, attendees, date
FROM (SELECT *, row_number() OVER (PARTITION BY key ORDER BY location DESC, response DESC) AS rn
      FROM ({attendance_sums}))
WHERE rn = 1
