SELECT * REPLACE (if(isnan(war), NULL, war) AS war) FROM season_batting WHERE pa >= 250
