SELECT * FROM batting_stints
