"""Column expressions for the pitch feed: teams and sides, pitch ordering and outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions.dates import utc_date

PITCH_KEY = ["game_pk", "at_bat_number", "pitch_number"]
XBA = "estimated_ba_using_speedangle"
XWOBA = "estimated_woba_using_speedangle"
SIDES = ["home", "away"]
ROLES = ["batter", "pitcher"]

# Hit events, ordered by total bases.
HITS = ["single", "double", "triple", "home_run"]

# Events that end a plate appearance without charging an at-bat: exact names, then prefixes.
NON_AT_BAT_EVENTS = ["walk", "intent_walk", "hit_by_pitch", "catcher_interf"]
NON_AT_BAT_PREFIXES = ["sac_", "caught_stealing", "pickoff"]

# Prefixes of baserunning events, which do not complete the batter's plate appearance.
BASE_RUNNING_PREFIXES = ["caught_stealing", "pickoff", "stolen_base"]

_PITCH_NUMBER_BITS = 32


def pitch_id() -> Column:
    """Return the pitch key as a struct for counting, or null if the row has no pitch number."""
    return F.when(F.isnotnull("pitch_number"), F.struct(*PITCH_KEY))


def pitch_block() -> Column:
    """Return the index of the pitch's block of 64 pitch numbers, which is almost always 0."""
    return F.shiftright("pitch_number", 6).alias("pitch_block")


def count_pitches_in_block(condition: Column | None = None) -> Column:
    """Return an aggregate counting distinct pitches per plate appearance and :func:`pitch_block`.

    Each pitch sets one bit in a bitmap, so duplicates have no effect. This shuffles a single row
    per plate appearance, whereas deduplicating first would shuffle every pitch.
    """
    bit = F.expr("shiftleft(1L, pitch_number % 64)")
    filtered_bit = bit if condition is None else F.when(condition, bit).otherwise(0)
    return F.bit_count(F.bit_or(filtered_bit))


def batting_side() -> Column:
    """Return ``away`` in the top of an inning and ``home`` in the bottom."""
    return F.when(F.col("inning_topbot") == "Top", "away").otherwise("home")


def pitching_side() -> Column:
    """Return ``home`` in the top of an inning and ``away`` in the bottom."""
    return F.when(F.col("inning_topbot") == "Top", "home").otherwise("away")


def team_for_side(side: Column) -> Column:
    """Return the team code for ``side``."""
    return F.when(side == "home", F.col("home_team")).otherwise(F.col("away_team"))


def opponent_for_side(side: Column) -> Column:
    """Return the opponent's team code for ``side``."""
    return F.when(side == "home", F.col("away_team")).otherwise(F.col("home_team"))


def pitch_order_key() -> Column:
    """Return a numeric sort key that uniquely identifies a pitch within its game.

    Unlike a struct, a numeric key lets Spark use hash aggregation for ``min`` and ``min_by``.
    """
    at_bat = F.col("at_bat_number").cast("long")
    return F.shiftleft(at_bat, _PITCH_NUMBER_BITS) + F.col("pitch_number")


def decode_pitch_order(order_key: Column) -> tuple[Column, Column]:
    """Unpack a :func:`pitch_order_key` into its at-bat number and pitch number."""
    at_bat = F.shiftright(order_key, _PITCH_NUMBER_BITS)
    return at_bat.cast("int"), (order_key % 2**_PITCH_NUMBER_BITS).cast("int")


def is_late_arriving() -> Column:
    """Check whether the pitch was published later than the UTC day after its game."""
    return F.datediff(utc_date("published_at"), "game_date") > 1


def is_batted_ball() -> Column:
    """Check whether the ball was put in play. Excludes fouls, even those with tracking data."""
    return F.col("type") == "X"


def is_hit() -> Column:
    """Check whether the plate appearance ended in a hit; null before its last pitch."""
    return F.col("events").isin(HITS)


def is_strikeout() -> Column:
    """Check whether the event is a strikeout, excluding ``strikeout_double_play``."""
    return F.col("events") == "strikeout"


def is_at_bat() -> Column:
    """Check whether the event counts as an official at-bat; null before the last pitch."""
    is_non_at_bat = F.col("events").isin(NON_AT_BAT_EVENTS)
    for prefix in NON_AT_BAT_PREFIXES:
        is_non_at_bat |= F.col("events").startswith(prefix)
    return ~is_non_at_bat


def ends_plate_appearance() -> Column:
    """Check for a batter event rather than a baserunning event; null before the last pitch."""
    return ~F.col("events").rlike(f"^({'|'.join(BASE_RUNNING_PREFIXES)})")


def total_bases() -> Column:
    """Return 1 for a single up to 4 for a home run, and 0 for any other event."""
    return F.array_position(F.lit(HITS), F.col("events"))


def post_pitch_total_runs() -> Column:
    """Return the combined score of both teams after the pitch."""
    return F.col("post_home_score") + F.col("post_away_score")
