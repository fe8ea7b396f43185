-- Yes replies on the tiles of a web map, zoom 0 to 12.
WITH placed AS (
  SELECT "group".group_id AS group_id, guests, CAST("group".group_lat AS DOUBLE) AS lat, CAST("group".group_lon AS DOUBLE) AS lon
  FROM rsvp_index
  WHERE response = 'yes' AND regexp_full_match("group".group_lat, '-?[0-9]+(\.[0-9]+)?')
    AND regexp_full_match("group".group_lon, '-?[0-9]+(\.[0-9]+)?')),
tiled AS (
  SELECT CAST(zoom AS INTEGER) AS zoom, CAST(floor((lon + 180) / 360 * pow(2, zoom)) AS BIGINT) AS x,
         CAST(floor((1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2 * pow(2, zoom)) AS BIGINT) AS y, group_id, guests
  FROM placed, range(13) AS zooms(zoom) WHERE abs(lat) <= 85.0511 AND lon >= -180 AND lon < 180)
SELECT zoom, x, y, count(*) AS replies, CAST(sum(guests + 1) AS BIGINT) AS headcount, count(DISTINCT group_id) AS groups
FROM tiled GROUP BY zoom, x, y
