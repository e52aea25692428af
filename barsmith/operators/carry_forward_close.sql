-- Dense grid per key carrying forward the close of the last bar of the newest bar minute.
WITH last_bar AS (
    SELECT ticker, session_date, time, close
    FROM minute_bars
    QUALIFY row_number() OVER (
        PARTITION BY ticker, session_date, time
        ORDER BY open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST
    ) = 1
),
grid AS (SELECT CAST(g AS INTEGER) AS t FROM range(400, 1959) r(g) WHERE g % 100 <= 59),
keys AS (SELECT ticker, session_date, min(time) AS first_time FROM minute_bars GROUP BY ticker, session_date),
dense AS (SELECT k.ticker, k.session_date, g.t FROM keys k JOIN grid g ON g.t >= k.first_time)
SELECT d.session_date, d.t AS time, d.ticker, l.time AS bar_time, l.close
FROM dense d ASOF JOIN last_bar l
  ON d.ticker = l.ticker AND d.session_date = l.session_date AND d.t >= l.time
