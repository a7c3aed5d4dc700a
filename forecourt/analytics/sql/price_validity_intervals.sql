WITH updates AS (
    SELECT s_id, p_carburant, p_maj, p_maj_date, max(p_prix) AS p_prix FROM daily_prices GROUP BY ALL
),
steps AS (
    SELECT *, lag(p_maj) OVER series AS previous_maj, lag(p_prix) OVER series AS previous_prix
    FROM updates
    WINDOW series AS (PARTITION BY s_id, p_carburant ORDER BY p_maj)
),
numbered AS (
    SELECT *, count(*) FILTER (p_prix IS DISTINCT FROM previous_prix)
              OVER (PARTITION BY s_id, p_carburant ORDER BY p_maj) AS run
    FROM steps
),
runs AS (
    SELECT s_id, p_carburant, run, p_prix, min(p_maj) AS valid_from, count(*) AS n_updates
    FROM numbered
    GROUP BY ALL
)
SELECT s_id, p_carburant, valid_from,
       lead(valid_from) OVER (PARTITION BY s_id, p_carburant ORDER BY valid_from) AS valid_to,
       p_prix, n_updates
FROM runs
