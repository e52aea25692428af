-- Rows and symbols per session of stored bars, enriched bars (at most 20 of a grid minute) and midday active tickers.
WITH minutes AS (
    SELECT ticker, session_date, time, count(*) AS bars FROM minute_bars GROUP BY ALL
)
SELECT 'raw' AS role, session_date, CAST(sum(bars) AS BIGINT) AS rows, count(DISTINCT ticker) AS tickers
FROM minutes GROUP BY session_date
UNION ALL
SELECT 'enriched', session_date, CAST(sum(least(bars, 20)) AS BIGINT), count(DISTINCT ticker)
FROM minutes WHERE time >= 400 AND time < 1959 AND time % 100 <= 59 GROUP BY session_date
UNION ALL
SELECT 'active', session_date, count(*), count(DISTINCT ticker)
FROM minutes WHERE time >= 1200 AND time < 1600 AND time % 100 <= 59 GROUP BY session_date
