WITH priced AS (
    SELECT *, round(p_prix * 1000)::BIGINT AS mills FROM daily_prices
),
medians AS (
    SELECT p_maj_date, p_carburant, list(mills ORDER BY mills)[(count(*) + 1) // 2] AS median_mills
    FROM priced
    GROUP BY ALL
),
flagged AS (
    SELECT *, 4 * abs(mills - median_mills) > abs(median_mills) AS is_outlier
    FROM priced JOIN medians USING (p_maj_date, p_carburant)
)
SELECT p_maj_date, p_carburant, count(*) AS n_rows, count(*) FILTER (is_outlier) AS n_outliers,
       avg(p_prix) AS plain_mean, avg(p_prix) FILTER (NOT is_outlier) AS clean_mean
FROM flagged
GROUP BY ALL
