-- Per ticker and session: repeats, crossed bars, nulls, bad and off-grid minutes and late bars.
WITH f AS (
    SELECT *, (time % 100 > 59 OR time >= 2400) AS bad_time
    FROM minute_bars
),
flags AS (
    SELECT *,
           CASE WHEN NOT bad_time THEN
               received_at > timezone('America/New_York',
                   make_timestamp(year(session_date), month(session_date), day(session_date),
                                  time // 100, time % 100, 0)) + INTERVAL 11 MINUTE
           END AS late_raw
    FROM f
),
per_minute AS (
    SELECT ticker, session_date, time, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM minute_bars)
    GROUP BY ticker, session_date, time
),
per_key AS (
    SELECT ticker, session_date, sum(distinct_rows) AS distinct_rows,
           count(*) FILTER (WHERE distinct_rows >= 2) AS repeated_minutes
    FROM per_minute GROUP BY ticker, session_date
)
SELECT f.ticker, f.session_date,
       count(*) AS rows,
       count(*) - any_value(k.distinct_rows) AS repeated_rows,
       any_value(k.repeated_minutes) AS repeated_minutes,
       count(*) FILTER (WHERE high < low) AS crossed,
       count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL) AS null_fields,
       count(*) FILTER (WHERE bad_time) AS bad_time,
       count(*) FILTER (WHERE NOT bad_time AND (time < 400 OR time >= 1959)) AS off_grid,
       count(*) FILTER (WHERE late_raw) AS late
FROM flags f JOIN per_key k USING (ticker, session_date)
GROUP BY f.ticker, f.session_date
