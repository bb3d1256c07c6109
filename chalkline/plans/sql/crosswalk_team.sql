SELECT key_mlbam AS batter, yearid AS season, stint, teamid
FROM batting_stints JOIN {clean_register} ON playerid = key_bbref
