-- Volume so far in a session against the mean by the same minute over up to ten earlier sessions of the ticker.
WITH bars AS (
    SELECT ticker, session_date, time, coalesce(volume, 0) AS volume
    FROM minute_bars WHERE time BETWEEN 0 AND 2359 AND time % 100 <= 59
    QUALIFY row_number() OVER (
        PARTITION BY ticker, session_date, time
        ORDER BY received_at DESC, open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST
    ) = 1
),
running AS (
    SELECT *, sum(volume) OVER (PARTITION BY ticker, session_date ORDER BY time) AS so_far FROM bars
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY session_date) AS session
    FROM (SELECT DISTINCT ticker, session_date FROM bars)
),
asked AS (
    SELECT r.*, n.session FROM running r JOIN numbered n USING (ticker, session_date)
    WHERE time >= 400 AND time < 1959
),
pairs AS (
    SELECT a.ticker, a.session_date, a.time, a.so_far, a.session, p.session_date AS past_date
    FROM asked a LEFT JOIN numbered p ON p.ticker = a.ticker AND p.session BETWEEN a.session - 10 AND a.session - 1
),
usual AS (
    SELECT p.ticker, p.session_date, p.time, any_value(p.so_far) AS so_far, count(p.past_date) AS past, coalesce(sum(r.so_far), 0) AS total
    FROM pairs p ASOF LEFT JOIN running r ON r.ticker = p.ticker AND r.session_date = p.past_date AND r.time <= p.time
    GROUP BY ALL
)
SELECT ticker, session_date, time, CAST(so_far AS BIGINT) AS volume_so_far, past AS past_sessions,
       CAST(total AS DOUBLE) / nullif(past, 0) AS usual_volume,
       CAST(so_far AS DOUBLE) / nullif(CAST(total AS DOUBLE) / nullif(past, 0), 0) AS relative_volume
FROM usual
