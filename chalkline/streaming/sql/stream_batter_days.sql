SELECT * FROM {batter_day_metrics}
