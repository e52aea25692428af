-- For every response, the first reason it is not loaded, or 'loaded'.
WITH w AS (
    SELECT DISTINCT regexp_replace(split_part(line, ',', 1), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS ticker
    FROM watchlist_lines
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY ticker, query_date ORDER BY fetched_at DESC, request_id DESC) AS rn
    FROM bar_payloads
)
SELECT request_id, ticker, query_date, status,
       CASE WHEN ticker NOT IN (SELECT ticker FROM w WHERE length(ticker) > 0) THEN 'not_listed'
            WHEN rn > 1 THEN 'superseded'
            WHEN results IS NULL THEN 'no_results'
            WHEN len(results) < 2 THEN 'too_few_bars'
            ELSE 'loaded' END AS reason,
       CAST(coalesce(len(results), 0) AS INTEGER) AS bars
FROM r
