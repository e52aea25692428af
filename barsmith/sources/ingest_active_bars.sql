-- Payload bars of tickers that a snapshot shows active, at that snapshot's minute (UTC).
WITH e AS (SELECT taken_at, unnest(tickers) AS x FROM market_snapshots),
active AS (
    SELECT DISTINCT CAST((epoch_us(taken_at) // 60000000) AS BIGINT) * 60000 AS t_ms, x.ticker AS ticker
    FROM e
    WHERE x.updated > 0 AND (x.updated // 60000000000) = (epoch_us(taken_at) // 60000000)
),
latest AS (
    SELECT * FROM bar_payloads
    QUALIFY row_number() OVER (PARTITION BY ticker, query_date ORDER BY fetched_at DESC, request_id DESC) = 1
),
pe AS (SELECT ticker, unnest(results) AS b FROM latest WHERE results IS NOT NULL AND len(results) >= 2)
SELECT pe.ticker,
       CAST(make_timestamp(b.t * 1000) AS DATE) AS session_date,
       CAST(hour(make_timestamp(b.t * 1000)) * 100 + minute(make_timestamp(b.t * 1000)) AS INTEGER) AS time,
       b.o AS open, b.h AS high, b.l AS low, b.c AS close,
       CAST(round_even(b.v, 0) AS BIGINT) AS volume,
       make_timestamp(a.t_ms * 1000) AS snapshot_minute
FROM pe JOIN active a ON a.ticker = pe.ticker AND a.t_ms = pe.b.t
