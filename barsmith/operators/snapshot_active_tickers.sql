-- Tickers whose last update falls in the UTC minute the snapshot was taken.
WITH e AS (
    SELECT taken_at, unnest(tickers) AS x FROM market_snapshots
)
SELECT DISTINCT make_timestamp(CAST((epoch_us(taken_at) // 60000000) AS BIGINT) * 60000000) AS snapshot_minute,
       x.ticker AS ticker
FROM e
WHERE x.updated > 0
  AND (x.updated // 60000000000) = (epoch_us(taken_at) // 60000000)
