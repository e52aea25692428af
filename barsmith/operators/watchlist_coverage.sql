-- Watchlist symbols and traded tickers: listed flag and stored bar count.
WITH w AS (
    SELECT DISTINCT regexp_replace(split_part(line, ',', 1), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS ticker
    FROM watchlist_lines
),
ws AS (SELECT ticker FROM w WHERE length(ticker) > 0),
c AS (SELECT ticker, count(*) AS bars FROM minute_bars GROUP BY ticker)
SELECT coalesce(ws.ticker, c.ticker) AS ticker, ws.ticker IS NOT NULL AS listed, coalesce(c.bars, 0) AS bars
FROM ws FULL OUTER JOIN c ON ws.ticker = c.ticker
