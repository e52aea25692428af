-- Per snapshot minute: tickers active in snapshots, with stored bars in that minute, and in both.
WITH e AS (SELECT taken_at, unnest(tickers) AS x FROM market_snapshots),
snap AS (
    SELECT DISTINCT make_timestamp(CAST((epoch_us(taken_at) // 60000000) AS BIGINT) * 60000000) AS snapshot_minute,
           x.ticker AS ticker
    FROM e
    WHERE x.updated > 0 AND (x.updated // 60000000000) = (epoch_us(taken_at) // 60000000)
),
bar AS (
    SELECT DISTINCT * FROM (
        SELECT CASE WHEN time % 100 <= 59 AND time >= 0 AND time < 2400 THEN
                   timezone('UTC', timezone('America/New_York',
                       make_timestamp(year(session_date), month(session_date), day(session_date),
                                      time // 100, time % 100, 0)))
               END AS snapshot_minute,
               ticker
        FROM minute_bars
    ) WHERE snapshot_minute IS NOT NULL
)
SELECT s.snapshot_minute,
       count(DISTINCT s.ticker) AS snapshot_tickers,
       (SELECT count(DISTINCT b.ticker) FROM bar b WHERE b.snapshot_minute = s.snapshot_minute) AS bar_tickers,
       count(DISTINCT CASE WHEN EXISTS (
           SELECT 1 FROM bar b WHERE b.snapshot_minute = s.snapshot_minute AND b.ticker = s.ticker
       ) THEN s.ticker END) AS both
FROM snap s
GROUP BY s.snapshot_minute
