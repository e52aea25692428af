-- Distinct non-empty symbols: text before the first comma, trimmed of white space.
SELECT DISTINCT ticker FROM (
    SELECT regexp_replace(split_part(line, ',', 1), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') AS ticker
    FROM watchlist_lines
) WHERE length(ticker) > 0
