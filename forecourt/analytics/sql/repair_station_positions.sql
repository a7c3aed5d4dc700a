WITH centres AS (
    SELECT code_insee, code_postal, latitude_centre AS c_lat, longitude_centre AS c_lng
    FROM communes
    WHERE latitude_centre IS NOT NULL AND longitude_centre IS NOT NULL
),
locations AS (
    SELECT DISTINCT s_id, s_cp, s_latitude, s_longitude FROM daily_prices
),
factors AS (
    SELECT unnest([10, 100, 100000]) AS f
),
guesses AS (
    SELECT *, 'none' AS slip, s_latitude AS lat, s_longitude AS lng FROM locations
    UNION ALL SELECT *, 'swapped', s_longitude, s_latitude FROM locations
    UNION ALL SELECT *, 'wrong_sign', s_latitude, -s_longitude FROM locations
    UNION ALL SELECT locations.*, 'times_' || f, s_latitude / f, s_longitude / f FROM locations, factors
    UNION ALL SELECT locations.*, 'over_' || f, s_latitude * f, s_longitude * f FROM locations, factors
),
fitting AS (
    SELECT *,
           2 * 6371 * asin(sqrt(
               sin(radians(c_lat - lat) / 2) ** 2
               + cos(radians(lat)) * cos(radians(c_lat)) * sin(radians(c_lng - lng) / 2) ** 2
           )) AS distance_km
    FROM guesses JOIN centres ON code_postal = s_cp
    WHERE abs(lat) <= 90 AND abs(lng) <= 180 AND (lat <> 0 OR lng <> 0) AND distance_km <= 30
)
SELECT s_id, s_cp, s_latitude, s_longitude, slip, lat AS latitude, lng AS longitude, distance_km
FROM fitting
WINDOW location AS (PARTITION BY s_id, s_cp, s_latitude, s_longitude)
QUALIFY NOT bool_or(slip = 'none') OVER location AND row_number() OVER (location ORDER BY distance_km, slip) = 1
