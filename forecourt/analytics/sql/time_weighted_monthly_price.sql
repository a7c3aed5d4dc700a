WITH updates AS (
    SELECT s_id, p_carburant, p_maj, p_maj_date, max(p_prix) AS p_prix FROM daily_prices GROUP BY ALL
),
steps AS (
    SELECT *, lag(p_maj) OVER series AS previous_maj, lag(p_prix) OVER series AS previous_prix
    FROM updates
    WINDOW series AS (PARTITION BY s_id, p_carburant ORDER BY p_maj)
),
months AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(p_maj_date)), max(p_maj_date), INTERVAL 1 MONTH
    ))::DATE AS month_start
    FROM daily_prices
),
pieces AS (
    SELECT *, epoch(least(p_maj, month_start + INTERVAL 1 MONTH) - greatest(previous_maj, month_start))
              AS duration
    FROM steps JOIN months ON previous_maj < month_start + INTERVAL 1 MONTH AND p_maj > month_start
)
SELECT s_id, p_carburant, month_start, sum(duration) AS seconds_covered,
       sum(duration * previous_prix) / sum(duration) AS mean_price
FROM pieces
GROUP BY ALL
