WITH positions AS (
    SELECT s_id, s_latitude AS lat, s_longitude AS lng
    FROM daily_prices
    WHERE s_latitude BETWEEN 41 AND 52 AND s_longitude BETWEEN -6 AND 10
    QUALIFY row_number() OVER (PARTITION BY s_id ORDER BY p_maj DESC, lat DESC, lng DESC) = 1
),
centres AS (
    SELECT code_insee, code_postal, latitude_centre AS c_lat, longitude_centre AS c_lng
    FROM communes
    WHERE latitude_centre IS NOT NULL AND longitude_centre IS NOT NULL
)
SELECT s_id, code_insee,
       2 * 6371 * asin(sqrt(
           sin(radians(c_lat - lat) / 2) ** 2
           + cos(radians(lat)) * cos(radians(c_lat)) * sin(radians(c_lng - lng) / 2) ** 2
       )) AS distance_km
FROM positions, centres
QUALIFY row_number() OVER (PARTITION BY s_id ORDER BY round(distance_km, 9), code_insee) = 1
