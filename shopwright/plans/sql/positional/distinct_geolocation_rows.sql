-- Each distinct geolocation row with its first position and number of copies.
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state,
       min(position) AS first_position, count(*) AS occurrences
FROM shop_geolocation GROUP BY ALL
