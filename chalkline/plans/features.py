"""Game features: one row per game with the recent form of both starters and the top batters.

A side's top batters are the nine with the most plate appearances in the lookback window, among
those who batted in the game. That includes substitutes, who are not known beforehand; ``pregame``
builds equivalent rows from announced lineups instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chalkline.functions.dates import Day, is_on_or_after
from chalkline.functions.numbers import has_moved
from chalkline.functions.pitch import (
    ROLES,
    SIDES,
    XBA,
    batting_side,
    count_pitches_in_block,
    is_late_arriving,
    pitch_block,
    pitching_side,
    pitch_order_key,
)
from chalkline.operators.skew import salted_join
from chalkline.plans.feed import unpivot_roles, with_xba
from chalkline.plans.form import (
    LOOKBACK_DAYS,
    PLAYER_KEY,
    attach_form,
    game_filter,
    filter_player_history,
    filter_to_lookback,
    plate_appearance_aggregates,
    build_player_history,
)
from chalkline.plans.games import (
    GAME_HEADER_COLUMNS,
    SCORE_COLUMNS,
    final_score_aggregates,
    find_batters,
)
from chalkline.plans.pitch_store import load_pitch_sources
from chalkline.session import materialize
from chalkline.sources.readers import read_pitches
from chalkline.sources.tables import KeyedTable
from chalkline.sources.warehouse import Warehouse

TOP_BATTERS = 9

# Tied batters share their average rank, so up to twice as many can qualify.
LINEUP_SLOTS = 2 * TOP_BATTERS

# Each game is stored with its distinct pitch count, which is used to detect newly arrived pitches.
PITCH_COUNT = "pitches"

_POST_SCORES = ["post_home_score", "post_away_score"]


def feature_names(slots: int = LINEUP_SLOTS) -> list[str]:
    """Return the feature column names in order: both starters, home batters, away batters."""
    starters = [f"{side}p_xba_4weeks" for side in SIDES]
    return starters + [
        f"{side}{slot}" for side in SIDES for slot in range(1, slots + 1)
    ]


def condense_pitches(pitches: DataFrame) -> DataFrame:
    """Pre-aggregate pitches for feature building in a single scan and materialize the result.

    Each pitch with an xBA keeps its own row. The other pitches of a plate appearance collapse into
    one row with their minimum pitch number. The ``pitches`` column counts distinct pitches per row.
    """
    play_cols = [
        *GAME_HEADER_COLUMNS,
        "inning",
        "inning_topbot",
        "at_bat_number",
        *ROLES,
        XBA,
    ]
    contact = F.when(F.isnotnull(XBA), F.col("pitch_number")).alias("contact")
    plays = pitches.groupBy(*play_cols, pitch_block(), contact).agg(
        F.min("pitch_number").alias("pitch_number"),
        count_pitches_in_block().alias(PITCH_COUNT),
        *[F.max(name).alias(name) for name in _POST_SCORES],
    )
    return materialize(plays.drop("pitch_block", "contact"))


def list_participants(plays: DataFrame) -> DataFrame:
    """Return each game's batters and first-inning pitchers from :func:`condense_pitches` output.

    Each row includes the game header columns and the maximum scores over that player's pitches, so
    the full game row can be built from these rows alone.
    """
    is_batter = F.col("role") == "batter"
    state_cols = [
        "inning",
        "inning_topbot",
        "at_bat_number",
        "pitch_number",
        *_POST_SCORES,
    ]
    side = F.when(is_batter, batting_side()).otherwise(pitching_side()).alias("side")
    return (
        unpivot_roles(plays, [*GAME_HEADER_COLUMNS, *state_cols, PITCH_COUNT])
        .filter(is_batter | (F.col("inning") == 1))
        .groupBy(*GAME_HEADER_COLUMNS, side, *PLAYER_KEY)
        .agg(
            F.min(pitch_order_key()).alias("first_pitch"),
            F.sum(F.when(is_batter, F.col(PITCH_COUNT))).alias(PITCH_COUNT),
            *[F.max(name).alias(name) for name in _POST_SCORES],
        )
    )


def mark_top_batters(
    form: DataFrame, *keys: str, tie_breaker: str | None = None
) -> DataFrame:
    """Add ``pa_rank`` and ``is_top`` per ``keys`` group; batters without history are unranked.

    With average ranks, two batters tied for ninth both qualify (9.5) but three do not (10). Each
    window partition holds one row per batter of one side, regardless of the game's pitch count.
    """
    order = [F.desc("window_pa"), *filter(None, [tie_breaker])]
    rank_window = Window.partitionBy(*keys).orderBy(*order)
    min_rank = F.rank().over(rank_window)
    max_rank = F.count("*").over(rank_window)
    pa_rank = F.when(F.col("window_pa") > 0, (min_rank + max_rank) / 2)
    is_top = F.coalesce(F.col("pa_rank") < TOP_BATTERS + 1, F.lit(False))
    return form.withColumn("pa_rank", pa_rank).withColumn("is_top", is_top)


def pivot_features(
    form: DataFrame, keys: list[str], slots: int, *aggregates: Column
) -> DataFrame:
    """Pivot form to one row per ``keys``, with a starter and up to ``slots`` batters per side.

    Batters fill the slots in descending xBA order. Batters with a null xBA are skipped.
    """

    def xba_for(side: str, role: str) -> Column:
        return F.when((F.col("side") == side) & (F.col("role") == role), F.col("xba"))

    def sorted_batter_xba(side: str) -> Column:
        return F.sort_array(F.collect_list(xba_for(side, "batter")), asc=False).alias(
            side
        )

    starters = [
        F.max(xba_for(side, "pitcher")).alias(f"{side}p_xba_4weeks") for side in SIDES
    ]
    games = form.groupBy(*keys).agg(
        *aggregates, *starters, *map(sorted_batter_xba, SIDES)
    )
    batters = [
        f"get({side}, {i}) AS {side}{i + 1}" for side in SIDES for i in range(slots)
    ]
    return games.selectExpr("*", *batters).drop(*SIDES)


def _select_form_history(pitches: DataFrame) -> DataFrame:
    """Build player history, limiting pitchers to batted balls and inning 1 (for start dates)."""
    is_relevant = (
        (F.col("role") == "batter") | F.isnotnull("xba") | (F.col("inning") == 1)
    )
    return build_player_history(pitches, "inning").filter(is_relevant)


def _assemble_game_features(
    participants: DataFrame, history: DataFrame, lookback_days: int, all_played: bool
) -> DataFrame:
    pa_aggs = plate_appearance_aggregates()
    lineup_key = ["game_pk", "side", "role"]
    form = attach_form(
        participants, history, PLAYER_KEY, lookback_days, pa_aggs, all_played=all_played
    )
    is_starter = F.col("first_pitch") == F.min("first_pitch").over(
        Window.partitionBy(*lineup_key)
    )
    is_selected = F.when(F.col("role") == "pitcher", is_starter).otherwise(
        F.col("is_top")
    )
    # Null out xBA for unselected players but keep their rows, which supply the header and score.
    masked = mark_top_batters(form, *lineup_key).withColumn(
        "xba", F.when(is_selected, F.col("xba"))
    )
    totals = [*final_score_aggregates(), F.sum(PITCH_COUNT).alias(PITCH_COUNT)]
    games = pivot_features(masked, GAME_HEADER_COLUMNS, LINEUP_SLOTS, *totals)
    return games.selectExpr(
        *GAME_HEADER_COLUMNS, *feature_names(), *SCORE_COLUMNS, PITCH_COUNT
    )


def build_game_summaries(
    plays: DataFrame,
    history: DataFrame | None = None,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each game's header columns, features, final score and pitch count.

    ``plays`` comes from :func:`condense_pitches`. Form is computed from the pitches in ``history``
    if given, otherwise from ``plays``.
    """
    form_history = _select_form_history(plays if history is None else history)
    return _assemble_game_features(
        list_participants(plays),
        form_history,
        lookback_days,
        all_played=history is None,
    )


def build_scored_features(
    pitches: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return each game's header columns, features and final score."""
    return build_game_summaries(condense_pitches(pitches), history).drop(PITCH_COUNT)


def build_features(pitches: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Build one feature table row per game."""
    return build_game_summaries(
        condense_pitches(pitches), lookback_days=lookback_days
    ).drop(*SCORE_COLUMNS)


def build_features_for_games(
    participants: DataFrame, history: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return :func:`build_game_summaries` rows for a subset of games, given all their participants.

    Only those players' pitches within the games' lookback windows are processed.
    """
    participants = materialize(participants)
    recent_history = _select_form_history(
        filter_to_lookback(history, participants, lookback_days)
    )
    player_history = materialize(filter_player_history(participants, recent_history))
    return _assemble_game_features(
        participants, player_history, lookback_days, all_played=False
    )


def feature_table(store: Warehouse, lookback_days: int = LOOKBACK_DAYS) -> KeyedTable:
    """Return the feature table. Each lookback has its own table, so window lengths never mix."""
    suffix = "" if lookback_days == LOOKBACK_DAYS else f"_{lookback_days}_days"
    return store.keyed_table(f"game_features{suffix}", ["game_pk"], "game_date")


def game_features(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    team: str | None = None,
    game_day: Day | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    require_history: bool = False,
    corrected: bool = False,
) -> DataFrame:
    """Build and store one row per game with the recent form of its starters and top batters.

    ``team`` and ``game_day`` filter the games to build; other stored games are preserved. Form
    always uses a player's full history in the lookback window, and is null if there is none.
    ``require_history`` returns only the games that have form for both starters and both lineups.
    ``corrected`` builds from the stored pitches with all revisions merged in.
    """
    store = Warehouse(spark, warehouse)
    pitches, history = load_pitch_sources(store, data_dir, corrected)
    table = feature_table(store, lookback_days)
    predicate = game_filter(team, game_day)
    if team is None and game_day is None:
        table.replace(
            build_game_summaries(
                condense_pitches(pitches), history, lookback_days
            ).drop(*SCORE_COLUMNS)
        )
    else:
        game_pitches = pitches.filter(
            game_filter(team, game_day, None if corrected else "game_year")
        )
        participants = list_participants(condense_pitches(game_pitches))
        summaries = build_features_for_games(
            participants, history or pitches, lookback_days
        )
        table.replace_part(summaries.drop(*SCORE_COLUMNS), predicate)
    features = table.read().filter(predicate).drop(PITCH_COUNT)
    return (
        features.dropna(subset=feature_names(slots=1)) if require_history else features
    )


def _build_batter_form(pitches: DataFrame, lookback_days: int) -> DataFrame:
    batters = find_batters(pitches)
    history = with_xba(pitches)
    pa_aggs = plate_appearance_aggregates()
    return attach_form(
        batters, history, ["batter"], lookback_days, pa_aggs, all_played=True
    )


def lineup_rank(
    spark: SparkSession, data_dir: str, *, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each batter's recent stats, rank and feature slot (if any) to explain the features.

    Slots such as ``home3`` are ordered by form, not by batting order.
    """
    form = _build_batter_form(read_pitches(spark, data_dir), lookback_days)
    has_slot = F.col("is_top") & F.isnotnull("xba")
    # Round to six decimals so that floating-point noise does not break ties between equal medians.
    slot_window = Window.partitionBy("game_pk", "side").orderBy(
        has_slot.desc(), F.round("xba", 6).desc(), "batter"
    )
    slot = F.when(
        has_slot, F.concat("side", F.row_number().over(slot_window).cast("string"))
    )
    return mark_top_batters(form, "game_pk", "side").select(
        "game_pk",
        "side",
        "batter",
        "window_pa",
        "xba",
        "pa_rank",
        "is_top",
        slot.alias("slot"),
    )


def top_batters(
    spark: SparkSession,
    data_dir: str,
    *,
    lookback_days: int = LOOKBACK_DAYS,
    ties: str = "average",
) -> DataFrame:
    """List each side's top nine batters per game by plate appearances in the lookback window.

    With ``ties="average"``, tied batters share their average rank. With ``ties="first"``, the lower
    id ranks first, so no side has more than nine.
    """
    tie_breakers = {"average": None, "first": "batter"}
    if ties not in tie_breakers:
        raise ValueError(f"ties must be average or first, not {ties}.")
    form = _build_batter_form(read_pitches(spark, data_dir), lookback_days)
    ranked = mark_top_batters(form, "game_pk", "side", tie_breaker=tie_breakers[ties])
    return ranked.filter("is_top").select(
        "game_pk", "side", "batter", "window_pa", "pa_rank"
    )


def rebuild_affected_features(
    pitches: DataFrame, updates: DataFrame, history: DataFrame
) -> DataFrame:
    """Recompute the :func:`build_game_summaries` rows that new or changed pitches can affect.

    These are the games containing those pitches, plus the same players' later games whose lookback
    window includes them. ``pitches`` supplies the games and ``history`` their form; both must
    already reflect ``updates``.
    """
    player_updates = materialize(
        unpivot_roles(updates, ["game_pk", "game_date"]).distinct()
    )
    end_dates = player_updates.select(
        F.date_add("game_date", LOOKBACK_DAYS).alias("game_date")
    )
    plays = condense_pitches(filter_to_lookback(pitches, end_dates, LOOKBACK_DAYS))
    candidates = materialize(list_participants(plays))

    # The collected set is bounded: at most one entry per calendar day for each player.
    update_dates = player_updates.groupBy(*PLAYER_KEY).agg(
        F.collect_set("game_date").alias("days")
    )
    in_window = F.exists(
        "days", lambda day: F.datediff("game_date", day).between(1, LOOKBACK_DAYS)
    )
    downstream = salted_join(candidates, update_dates, PLAYER_KEY).filter(in_window)
    affected = (
        downstream.select("game_pk").union(player_updates.select("game_pk")).distinct()
    )
    return build_features_for_games(
        candidates.join(affected, "game_pk", "left_semi"), history
    )


def _find_stale_plays(pitches: DataFrame, stored_features: DataFrame) -> DataFrame:
    """Return the plays of games that are not yet stored or whose pitch count has changed."""
    plays = condense_pitches(pitches)
    pitch_counts = plays.groupBy("game_pk").agg(F.sum(PITCH_COUNT).alias(PITCH_COUNT))
    stale_games = pitch_counts.join(
        stored_features, ["game_pk", PITCH_COUNT], "left_anti"
    )
    return salted_join(plays, stale_games.select("game_pk"), ["game_pk"], "left_semi")


def classify_feature_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Add a ``change`` column marking each game in ``after`` as inserted, updated or same."""
    features = F.array(*feature_names())
    old = before.select("game_pk", features.alias("old"))
    has_changed = F.array_contains(F.zip_with("old", features, has_moved), True)
    change = (
        F.when(F.isnull("old"), "inserted")
        .when(has_changed, "updated")
        .otherwise("same")
    )
    return (
        after.join(old, "game_pk", "left")
        .withColumn("change", change)
        .drop("old", PITCH_COUNT)
    )


def game_features_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    published_since: Day | None = None,
) -> DataFrame:
    """Rebuild and upsert features for only the games affected by late-arriving pitches.

    A missing table is first built from the on-time pitches, and ``change`` reports how the late
    ones affected each game. For an existing table, every game whose pitch count has changed is
    refreshed. Daily incremental runs pass ``published_since`` to process only pitches published on
    or after that date; ``change`` is then relative to the table's previous state.
    """
    pitches = read_pitches(spark, data_dir)
    table = feature_table(Warehouse(spark, warehouse))
    if published_since is not None:
        before = table.read()
        updates = pitches.filter(is_on_or_after("published_at", published_since))
    else:
        before = build_features(pitches.filter(~is_late_arriving()))
        updates = pitches.filter(is_late_arriving())
        if table.exists():
            updates = _find_stale_plays(pitches, table.read())
        else:
            before = table.replace(before)
    table.merge(
        rebuild_affected_features(pitches, updates, pitches).drop(*SCORE_COLUMNS)
    )
    return classify_feature_changes(before, table.read())
