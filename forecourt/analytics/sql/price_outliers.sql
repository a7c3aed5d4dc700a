WITH priced AS (
    SELECT *, round(p_prix * 1000)::BIGINT AS mills FROM daily_prices
),
medians AS (
    SELECT p_maj_date, p_carburant, list(mills ORDER BY mills)[(count(*) + 1) // 2] AS median_mills
    FROM priced
    GROUP BY ALL
)
SELECT s_id, p_carburant, p_maj, p_prix, median_mills, if(mills > median_mills, 'high', 'low') AS direction
FROM priced JOIN medians USING (p_maj_date, p_carburant)
WHERE 4 * abs(mills - median_mills) > abs(median_mills)
