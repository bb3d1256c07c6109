SELECT DISTINCT pitcher, events FROM pitches
