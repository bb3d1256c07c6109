-- One row per quote, with NaN as null.
SELECT DISTINCT * REPLACE (if(isnan(total_line), NULL, total_line) AS total_line) FROM odds_quotes
