WITH partitions AS (
    SELECT if(contains(file_path, 'day='), 'day', 'month') AS grain,
           try_cast(
               file_path[19:22] || '-' || file_path[30:31] || '-' || if(grain = 'day', file_path[37:38], '01')
               AS DATE
           ) AS period_start,
           size_bytes, modified_at
    FROM lake_files
    WHERE regexp_full_match(file_path, 'daily_prices/year=\d{4}/month=\d{2}(/day=\d{2})?/data\.parquet')
      AND period_start IS NOT NULL
),
months AS (
    SELECT date_trunc('month', period_start)::DATE AS month_start, count(*) AS n_day_files,
           sum(size_bytes)::BIGINT AS day_bytes, max(modified_at) AS loaded_at
    FROM partitions
    WHERE grain = 'day'
    GROUP BY ALL
)
SELECT month_start, n_day_files, day_bytes,
       CASE WHEN row_number() OVER (ORDER BY month_start DESC) <= 2 THEN 'recent'
            WHEN modified_at IS NULL THEN 'missing'
            WHEN loaded_at > modified_at THEN 'stale'
            ELSE 'current' END AS reason
FROM months LEFT JOIN partitions ON grain = 'month' AND period_start = month_start
