WITH positions AS (
    SELECT s_id, s_latitude AS lat, s_longitude AS lng
    FROM daily_prices
    WHERE s_latitude BETWEEN 41 AND 52 AND s_longitude BETWEEN -6 AND 10
    QUALIFY row_number() OVER (PARTITION BY s_id ORDER BY p_maj DESC, lat DESC, lng DESC) = 1
),
updates AS (
    SELECT s_id, p_carburant, p_maj, p_maj_date, max(p_prix) AS p_prix FROM daily_prices GROUP BY ALL
),
steps AS (
    SELECT *, lag(p_maj) OVER series AS previous_maj, lag(p_prix) OVER series AS previous_prix
    FROM updates
    WINDOW series AS (PARTITION BY s_id, p_carburant ORDER BY p_maj)
),
neighbours AS (
    SELECT a.s_id, b.s_id AS rival_id,
           2 * 6371 * asin(sqrt(
               sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2
           )) AS km
    FROM positions AS a JOIN positions AS b ON b.lat BETWEEN a.lat - 0.02 AND a.lat + 0.02
    WHERE a.s_id <> b.s_id AND km <= 2
),
sellers AS (
    SELECT DISTINCT s_id, p_carburant FROM daily_prices
),
rivals AS (
    SELECT own.s_id, own.p_carburant, rival_id
    FROM sellers AS own
    JOIN neighbours ON neighbours.s_id = own.s_id
    JOIN sellers AS rival ON rival.s_id = rival_id AND rival.p_carburant = own.p_carburant
    QUALIFY row_number() OVER (PARTITION BY own.s_id, own.p_carburant ORDER BY round(km, 9), rival_id) = 1
),
changes AS (
    SELECT *, p_prix > previous_prix AS is_rise FROM steps WHERE p_prix <> previous_prix
)
SELECT r.s_id, r.p_carburant, r.rival_id, count(DISTINCT own.p_maj) AS n_changes,
       count(DISTINCT own.p_maj) FILTER (cue.p_maj IS NOT NULL) AS n_following
FROM rivals AS r
LEFT JOIN changes AS own ON own.s_id = r.s_id AND own.p_carburant = r.p_carburant
LEFT JOIN changes AS cue
  ON cue.s_id = r.rival_id AND cue.p_carburant = r.p_carburant AND cue.is_rise = own.is_rise
 AND cue.p_maj < own.p_maj AND cue.p_maj >= own.p_maj - INTERVAL 3 HOUR
GROUP BY ALL
