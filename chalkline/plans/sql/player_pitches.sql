-- Every pitch under its batter and under its pitcher.
SELECT *, unnest(['batter', 'pitcher']) AS role, unnest([batter, pitcher]) AS player
FROM {distinct_pitches}
