-- Daily job over 2025-10-15 to 2025-10-21: each day's own payload bars, enriched per session.
WITH w AS (
    SELECT DISTINCT regexp_replace(split_part(line, ',', 1), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS ticker
    FROM watchlist_lines
),
latest AS (
    SELECT * FROM bar_payloads
    WHERE query_date BETWEEN DATE '2025-10-15' AND DATE '2025-10-21' AND ticker IN (SELECT ticker FROM w WHERE length(ticker) > 0)
    QUALIFY row_number() OVER (PARTITION BY ticker, query_date ORDER BY fetched_at DESC, request_id DESC) = 1
),
e AS (
    SELECT ticker, query_date, unnest(results) AS b FROM latest
    WHERE results IS NOT NULL AND len(results) >= 2
),
day_bars AS (
    SELECT * FROM (
        SELECT ticker,
               CAST(make_timestamp(b.t * 1000) AS DATE) AS session_date,
               CAST(hour(make_timestamp(b.t * 1000)) * 100 + minute(make_timestamp(b.t * 1000)) AS INTEGER) AS time,
               b.o AS open, b.h AS high, b.l AS low, b.c AS close,
               CAST(round_even(b.v, 0) AS BIGINT) AS volume, query_date
        FROM e
    ) WHERE session_date = query_date
),
b AS (
    SELECT ticker, session_date, time, open, high, low, close,
           row_number() OVER (
               PARTITION BY ticker, session_date
               ORDER BY time, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST
           ) AS pos
    FROM day_bars
),
m AS (
    SELECT *, max(pos) OVER (PARTITION BY ticker, session_date, time) AS last_pos
    FROM b
),
ends AS (
    SELECT DISTINCT ticker, session_date, time, last_pos FROM m
),
ind AS (
    SELECT e.ticker, e.session_date, e.time,
           sum(CAST(x.close AS DECIMAL(30, 12))) AS close_sum,
           count(x.close) AS close_n,
           max(CASE WHEN x.pos > e.last_pos - 20 THEN x.high END) AS hh,
           min(CASE WHEN x.pos > e.last_pos - 20 THEN x.low END) AS ll
    FROM ends e
    JOIN b x
      ON x.ticker = e.ticker AND x.session_date = e.session_date
     AND x.pos BETWEEN e.last_pos - 20 AND e.last_pos
    GROUP BY e.ticker, e.session_date, e.time
)
SELECT m.ticker AS stock, m.session_date, m.time, m.open, m.high, m.low, m.close,
       CASE WHEN i.close_n > 0 THEN CAST(i.close_sum AS DOUBLE) / i.close_n END AS sma21,
       CASE WHEN i.hh - i.ll = 0 THEN m.high - m.low
            ELSE (m.high - m.low) / (i.hh - i.ll) END AS rangeratio21
FROM m
JOIN ind i USING (ticker, session_date, time)
WHERE m.time >= 400 AND m.time < 1959 AND m.time % 100 <= 59
  AND m.last_pos - m.pos < 20
