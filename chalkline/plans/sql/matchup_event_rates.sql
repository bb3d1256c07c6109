SELECT *, event_count / total_abs AS pct
FROM {matchup_event_counts} JOIN {matchup_pa} USING (pitcher, batter)
