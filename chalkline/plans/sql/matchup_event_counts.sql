SELECT pitcher, batter, events, count(*) AS event_count
FROM {distinct_pitches} WHERE events IS NOT NULL GROUP BY ALL
