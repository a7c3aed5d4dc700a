WITH positions AS (
    SELECT s_id, s_latitude AS lat, s_longitude AS lng
    FROM daily_prices
    WHERE s_latitude BETWEEN 41 AND 52 AND s_longitude BETWEEN -6 AND 10
    QUALIFY row_number() OVER (PARTITION BY s_id ORDER BY p_maj DESC, lat DESC, lng DESC) = 1
),
current_prices AS (
    SELECT s_id, p_carburant, p_maj, p_prix, s_cp
    FROM daily_prices
    WHERE p_maj_date >= '2024-02-01' AND p_prix > 0
    QUALIFY row_number() OVER (PARTITION BY s_id, p_carburant ORDER BY p_maj DESC, p_prix DESC, s_cp DESC) = 1
),
centres AS (
    SELECT code_insee, code_postal, latitude_centre AS c_lat, longitude_centre AS c_lng
    FROM communes
    WHERE latitude_centre IS NOT NULL AND longitude_centre IS NOT NULL
),
nearby AS (
    SELECT s_id, code_insee,
           2 * 6371 * asin(sqrt(
               sin(radians(c_lat - lat) / 2) ** 2
               + cos(radians(lat)) * cos(radians(c_lat)) * sin(radians(c_lng - lng) / 2) ** 2
           )) AS distance_km
    FROM positions JOIN centres ON c_lat BETWEEN lat - 0.2 AND lat + 0.2
    WHERE distance_km <= 15
)
SELECT code_insee, p_carburant, count(*) OVER (PARTITION BY code_insee, p_carburant) AS n_stations,
       s_id, p_prix, distance_km
FROM nearby JOIN current_prices USING (s_id)
QUALIFY row_number() OVER (PARTITION BY code_insee, p_carburant ORDER BY p_prix, s_id) = 1
