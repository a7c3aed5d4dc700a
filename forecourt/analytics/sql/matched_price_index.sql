WITH weekly AS (
    SELECT s_id, p_carburant, date_trunc('week', p_maj_date)::DATE AS week_start, p_prix
    FROM daily_prices
    WHERE p_prix > 0
    QUALIFY row_number() OVER (PARTITION BY s_id, p_carburant, week_start ORDER BY p_maj DESC, p_prix DESC) = 1
),
links AS (
    SELECT w.p_carburant, w.week_start, count(b.s_id) AS n_matched,
           coalesce(geomean(w.p_prix / b.p_prix), 1) AS link
    FROM weekly AS w
    LEFT JOIN weekly AS b
      ON b.s_id = w.s_id AND b.p_carburant = w.p_carburant AND b.week_start = w.week_start - 7
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY p_carburant ORDER BY week_start) AS price_index
FROM links
