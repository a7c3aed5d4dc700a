SELECT quote_date, 'BZ=F' AS ticker, close_bz AS close_price, high_bz AS high_price, low_bz AS low_price,
       open_bz AS open_price, volume_bz AS volume
FROM market_quotes
WHERE coalesce(close_bz, high_bz, low_bz, open_bz, volume_bz) IS NOT NULL
UNION ALL
SELECT quote_date, 'XA=F' AS ticker, close_xa AS close_price, high_xa AS high_price, low_xa AS low_price,
       open_xa AS open_price, volume_xa AS volume
FROM market_quotes
WHERE coalesce(close_xa, high_xa, low_xa, open_xa, volume_xa) IS NOT NULL
UNION ALL
SELECT quote_date, 'XB=F' AS ticker, close_xb AS close_price, high_xb AS high_price, low_xb AS low_price,
       open_xb AS open_price, volume_xb AS volume
FROM market_quotes
WHERE coalesce(close_xb, high_xb, low_xb, open_xb, volume_xb) IS NOT NULL
