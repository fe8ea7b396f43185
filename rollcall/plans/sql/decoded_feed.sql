-- Every decodable feed row as a typed flat record.
SELECT seq, arrival_ts, rsvp_id, response, guests, mtime, visibility, event_id, event_name,
       event_url, event_time, group_id, group_name, group_city, group_country, group_state,
       group_urlname, group_lat, group_lon, group_topics, member_id, member_name,
       other_services, photo, venue_id, venue_name, venue_lat, venue_lon
FROM ({parsed_feed}) WHERE reason IS NULL
