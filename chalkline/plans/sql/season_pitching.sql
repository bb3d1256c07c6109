SELECT * REPLACE (if(isnan(ip), NULL, ip) AS ip) FROM season_pitching
