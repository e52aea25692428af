-- Each listed symbol's bar at 2025-10-17 10:00 New York time from its latest payload of that day.
WITH w AS (
    SELECT DISTINCT regexp_replace(split_part(line, ',', 1), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS ticker
    FROM watchlist_lines
),
latest AS (
    SELECT * FROM bar_payloads
    WHERE query_date = DATE '2025-10-17'
      AND ticker IN (SELECT ticker FROM w WHERE length(ticker) > 0)
    QUALIFY row_number() OVER (PARTITION BY ticker, query_date ORDER BY fetched_at DESC, request_id DESC) = 1
),
e AS (
    SELECT ticker, generate_subscripts(results, 1) AS pos, unnest(results) AS b
    FROM latest WHERE results IS NOT NULL
)
SELECT ticker, 1000 AS time, b.o AS open, b.h AS high, b.l AS low, b.c AS close, b.v AS volume
FROM e
WHERE b.t = epoch_ms(timezone('America/New_York', TIMESTAMP '2025-10-17 10:00:00'))
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY pos DESC) = 1
