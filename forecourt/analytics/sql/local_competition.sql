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
neighbours AS (
    SELECT a.s_id, b.s_id AS rival_id,
           2 * 6371 * asin(sqrt(
               sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2
           )) AS km
    FROM positions AS a JOIN positions AS b ON b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02
    WHERE a.s_id <> b.s_id AND km <= 2
)
SELECT own.s_id, own.p_carburant, own.p_prix,
       count(rival.s_id) AS n_rivals, count(*) FILTER (rival.p_prix < own.p_prix) AS n_cheaper,
       min(rival.p_prix) AS lowest_rival_price, avg(rival.p_prix) AS mean_rival_price
FROM current_prices AS own
JOIN positions ON positions.s_id = own.s_id
LEFT JOIN neighbours ON neighbours.s_id = own.s_id
LEFT JOIN current_prices AS rival ON rival.s_id = rival_id AND rival.p_carburant = own.p_carburant
GROUP BY ALL
