SELECT * EXCLUDE (role) FROM {requested_pitches} WHERE role = 'batter'
