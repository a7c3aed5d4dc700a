WITH pauses AS (
    SELECT *, p_maj - lag(p_maj) OVER (PARTITION BY s_id ORDER BY p_maj) AS pause FROM daily_prices
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY s_id ORDER BY p_maj) AS session_no
    FROM pauses
)
SELECT s_id, min(p_maj) AS first_update, max(p_maj) AS last_update, count(*) AS n_updates,
       count(DISTINCT p_carburant) AS n_fuels
FROM numbered
GROUP BY s_id, session_no
