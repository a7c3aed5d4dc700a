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
stored AS (
    SELECT max(least(period_start, DATE '2024-03-03')) AS newest FROM partitions WHERE grain = 'day'
),
days AS (
    SELECT unnest(generate_series(newest - 1, DATE '2024-03-03', INTERVAL 1 DAY))::DATE AS feed_date
    FROM stored
)
SELECT 'refresh' AS run_mode, feed_date, if(feed_date = '2024-03-03', 'instantane', 'jour') AS feed_kind,
       'https://feeds.fuel.example/' || feed_kind || if(feed_kind = 'jour', strftime(feed_date, '/%Y%m%d'), '')
           AS url
FROM days
UNION ALL
SELECT 'backfill', make_date(year, 1, 1), 'annee', 'https://feeds.fuel.example/annee/' || year
FROM generate_series(2023, 2024) AS years (year)
