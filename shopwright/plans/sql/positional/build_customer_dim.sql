-- Customers of known zips, with the place of their zip.
WITH gaz AS (SELECT state_name, city, any_value(latitude) AS glat, any_value(longitude) AS glng FROM shop_gazetteer GROUP BY state_name, city),
raw AS (SELECT geolocation_zip_code_prefix AS zip_code, geolocation_lat AS lat, geolocation_lng AS lng, geolocation_city AS c, geolocation_state AS s, min(position) AS position
        FROM shop_geolocation GROUP BY ALL),
named AS (SELECT zip_code, CASE WHEN lat > 5 THEN -lat ELSE lat END AS lat, CASE WHEN lng > 0 THEN -lng ELSE lng END AS lng, nome AS state_name,
                 CASE WHEN c IS NOT NULL THEN coalesce(list_aggregate(list_transform(range(1, length(c) + 1),
                     lambda i: CASE WHEN i > 1 AND regexp_matches(c[i - 1], '\p{L}') THEN lower(c[i]) ELSE upper(c[i]) END), 'string_agg', ''), '') END AS city
          FROM raw JOIN shop_states ON s = sigla QUALIFY row_number() OVER (PARTITION BY zip_code ORDER BY raw.position) = 1),
geo AS (SELECT zip_code, CASE WHEN lng < -73 OR lng > -34 OR lat < -33 THEN g.glat ELSE lat END AS geolatitud,
               CASE WHEN lng < -73 OR lng > -34 OR lat < -33 THEN g.glng ELSE lng END AS geolongitud, n.city, n.state_name
        FROM named n LEFT JOIN gaz g ON g.state_name = n.state_name AND g.city = n.city)
SELECT customer_id, customer_unique_id, zip_code, city, state_name FROM shop_customers JOIN geo ON customer_zip_code_prefix = zip_code
