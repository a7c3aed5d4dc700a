WITH updates AS (
    SELECT s_id, p_carburant, p_maj, p_maj_date, max(p_prix) AS p_prix FROM daily_prices GROUP BY ALL
),
steps AS (
    SELECT *, lag(p_maj) OVER series AS previous_maj, lag(p_prix) OVER series AS previous_prix
    FROM updates
    WINDOW series AS (PARTITION BY s_id, p_carburant ORDER BY p_maj)
)
SELECT s_id, p_carburant, p_maj, p_prix, previous_maj, previous_prix
FROM steps
WHERE 10 * abs(round(p_prix * 1000) - round(previous_prix * 1000)) > abs(round(previous_prix * 1000))
