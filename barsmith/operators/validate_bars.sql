-- Quarantined stored bars with the first rule each breaks.
SELECT * FROM (
    SELECT *,
           CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'null_price'
                WHEN time % 100 > 59 OR time >= 2400 THEN 'bad_time'
                WHEN high < low THEN 'crossed' END AS reason
    FROM minute_bars
) WHERE reason IS NOT NULL
