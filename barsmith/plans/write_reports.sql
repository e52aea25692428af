-- Both reports as written and read back: report name, session and line.
SELECT 'sma' AS report, session_date, line FROM (
WITH b AS (
    SELECT ticker, session_date, time, close,
           row_number() OVER (
               PARTITION BY ticker, session_date
               ORDER BY time, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST
           ) AS pos
    FROM minute_bars
),
ends AS (SELECT ticker, session_date, time, max(pos) AS last_pos FROM b GROUP BY ticker, session_date, time),
minute_sma AS (
    SELECT e.ticker, e.session_date, e.time,
           CASE WHEN count(x.close) > 0
                THEN CAST(sum(CAST(x.close AS DECIMAL(30, 12))) AS DOUBLE) / count(x.close) END AS sma
    FROM ends e
    JOIN b x ON x.ticker = e.ticker AND x.session_date = e.session_date
            AND x.pos BETWEEN e.last_pos - 20 AND e.last_pos
    GROUP BY e.ticker, e.session_date, e.time
),
grid AS (SELECT CAST(g AS INTEGER) AS t FROM range(400, 1959) r(g) WHERE g % 100 <= 59),
keys AS (SELECT ticker, session_date, min(time) AS first_time FROM minute_bars GROUP BY ticker, session_date),
dense AS (
    SELECT k.ticker, k.session_date, g.t FROM keys k JOIN grid g ON g.t >= k.first_time
),
carried AS (
    SELECT d.ticker, d.session_date, d.t, s.sma
    FROM dense d ASOF JOIN minute_sma s
      ON d.ticker = s.ticker AND d.session_date = s.session_date AND d.t >= s.time
)
SELECT session_date, t AS time, ticker,
       CAST(t AS VARCHAR) || ' ' || ticker || ' 21 SMA: '
       || CAST(CAST(CASE WHEN sma >= 1 THEN printf('%.2f', sma) ELSE printf('%.3f', sma) END AS DOUBLE) AS VARCHAR) AS line
FROM carried
WHERE sma IS NOT NULL
)
UNION ALL
SELECT 'rr' AS report, session_date, line FROM (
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
    SELECT e.ticker, e.session_date, e.time, max(x.high) AS hh, min(x.low) AS ll
    FROM ends e
    JOIN b x ON x.ticker = e.ticker AND x.session_date = e.session_date
            AND x.pos BETWEEN e.last_pos - 19 AND e.last_pos
    GROUP BY e.ticker, e.session_date, e.time
),
rr AS (
    SELECT m.session_date, m.time, m.ticker,
           CASE WHEN i.hh - i.ll = 0 THEN m.high - m.low ELSE (m.high - m.low) / (i.hh - i.ll) END AS v
    FROM m JOIN ind i USING (ticker, session_date, time)
    WHERE m.time >= 400 AND m.time < 1959 AND m.time % 100 <= 59 AND m.last_pos - m.pos < 20
)
SELECT session_date, time, ticker,
       CAST(time AS VARCHAR) || ' ' || ticker || ' Range Ratio: '
       || CAST(CAST(CASE WHEN v >= 1 THEN printf('%.2f', v) ELSE printf('%.3f', v) END AS DOUBLE) AS VARCHAR) AS line
FROM rr
WHERE v IS NOT NULL
)
