-- The rows of each side's newest card.
SELECT DISTINCT * FROM lineup_cards
QUALIFY posted_at = max(posted_at) OVER (PARTITION BY game_pk, side)
