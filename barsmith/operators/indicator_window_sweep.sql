-- Enriched grid bars for the window settings (9, 8), (21, 20) and (50, 49).
WITH b AS (
    SELECT ticker, session_date, time, open, high, low, close,
           row_number() OVER (
               PARTITION BY ticker, session_date
               ORDER BY time, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST
           ) AS pos
    FROM minute_bars
),
m AS (SELECT *, max(pos) OVER (PARTITION BY ticker, session_date, time) AS last_pos FROM b),
ends AS (SELECT DISTINCT ticker, session_date, time, last_pos FROM m),
ind AS (
    SELECT 9 AS n, 8 AS k, e.ticker, e.session_date, e.time,
           sum(CASE WHEN x.pos > e.last_pos - 9 THEN CAST(x.close AS DECIMAL(30, 12)) END) AS close_sum,
           count(CASE WHEN x.pos > e.last_pos - 9 THEN x.close END) AS close_n,
           max(CASE WHEN x.pos > e.last_pos - 8 THEN x.high END) AS hh,
           min(CASE WHEN x.pos > e.last_pos - 8 THEN x.low END) AS ll
    FROM ends e
    JOIN b x ON x.ticker = e.ticker AND x.session_date = e.session_date
            AND x.pos > e.last_pos - 9 AND x.pos <= e.last_pos
    GROUP BY e.ticker, e.session_date, e.time
    UNION ALL
    SELECT 21 AS n, 20 AS k, e.ticker, e.session_date, e.time,
           sum(CASE WHEN x.pos > e.last_pos - 21 THEN CAST(x.close AS DECIMAL(30, 12)) END) AS close_sum,
           count(CASE WHEN x.pos > e.last_pos - 21 THEN x.close END) AS close_n,
           max(CASE WHEN x.pos > e.last_pos - 20 THEN x.high END) AS hh,
           min(CASE WHEN x.pos > e.last_pos - 20 THEN x.low END) AS ll
    FROM ends e
    JOIN b x ON x.ticker = e.ticker AND x.session_date = e.session_date
            AND x.pos > e.last_pos - 21 AND x.pos <= e.last_pos
    GROUP BY e.ticker, e.session_date, e.time
    UNION ALL
    SELECT 50 AS n, 49 AS k, e.ticker, e.session_date, e.time,
           sum(CASE WHEN x.pos > e.last_pos - 50 THEN CAST(x.close AS DECIMAL(30, 12)) END) AS close_sum,
           count(CASE WHEN x.pos > e.last_pos - 50 THEN x.close END) AS close_n,
           max(CASE WHEN x.pos > e.last_pos - 49 THEN x.high END) AS hh,
           min(CASE WHEN x.pos > e.last_pos - 49 THEN x.low END) AS ll
    FROM ends e
    JOIN b x ON x.ticker = e.ticker AND x.session_date = e.session_date
            AND x.pos > e.last_pos - 50 AND x.pos <= e.last_pos
    GROUP BY e.ticker, e.session_date, e.time
)
SELECT i.n AS sma_bars, i.k AS ratio_bars, m.ticker AS stock, m.session_date, m.time,
       m.open, m.high, m.low, m.close,
       CASE WHEN i.close_n > 0 THEN CAST(i.close_sum AS DOUBLE) / i.close_n END AS sma,
       CASE WHEN i.hh - i.ll = 0 THEN m.high - m.low ELSE (m.high - m.low) / (i.hh - i.ll) END AS rangeratio
FROM m
JOIN ind i ON i.ticker = m.ticker AND i.session_date = m.session_date AND i.time = m.time
WHERE m.time >= 400 AND m.time < 1959 AND m.time % 100 <= 59 AND m.last_pos - m.pos < i.k
