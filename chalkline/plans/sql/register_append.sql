SELECT * EXCLUDE (released_on), released_on AS added_on FROM {register_history}
QUALIFY row_number() OVER (PARTITION BY key_mlbam ORDER BY released_on NULLS FIRST) = 1
