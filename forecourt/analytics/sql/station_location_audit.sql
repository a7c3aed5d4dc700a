WITH centres AS (
    SELECT code_insee, code_postal, latitude_centre AS c_lat, longitude_centre AS c_lng
    FROM communes
    WHERE latitude_centre IS NOT NULL AND longitude_centre IS NOT NULL
),
locations AS (
    SELECT DISTINCT s_id, s_cp, s_latitude AS lat, s_longitude AS lng FROM daily_prices
),
measured AS (
    SELECT s_id, s_cp, lat, lng,
           min(2 * 6371 * asin(sqrt(
               sin(radians(c_lat - lat) / 2) ** 2
               + cos(radians(lat)) * cos(radians(c_lat)) * sin(radians(c_lng - lng) / 2) ** 2
           ))) AS km
    FROM locations LEFT JOIN centres ON code_postal = s_cp
    GROUP BY ALL
)
SELECT s_id, s_cp, lat AS s_latitude, lng AS s_longitude,
       CASE WHEN lat IS NULL OR lng IS NULL THEN 'missing'
            WHEN abs(lat) > 90 OR abs(lng) > 180 OR (lat = 0 AND lng = 0) THEN 'invalid'
            WHEN km IS NULL THEN 'unknown_postcode'
            WHEN km > 30 THEN 'far'
            ELSE 'ok' END AS verdict,
       if(verdict IN ('far', 'ok'), km, NULL) AS distance_km
FROM measured
