-- Archived RSVPs modified since the UTC midnight of the default run (2024-05-12 09:00 UTC).
SELECT rsvp_id, response, guests, mtime, visibility,
       event.event_id AS event_id, event.event_name AS event_name,
       event.event_url AS event_url, event.time AS event_time,
       "group".group_id AS group_id, "group".group_name AS group_name,
       "group".group_city AS group_city, "group".group_country AS group_country,
       "group".group_state AS group_state, "group".group_urlname AS group_urlname,
       "group".group_lat AS group_lat, "group".group_lon AS group_lon,
       "group".group_topics AS group_topics,
       member.member_id AS member_id, member.member_name AS member_name,
       member.other_services AS other_services, member.photo AS photo,
       venue.venue_id AS venue_id, venue.venue_name AS venue_name,
       venue.lat AS venue_lat, venue.lon AS venue_lon
FROM rsvp_index
WHERE mtime >= 1715472000000
