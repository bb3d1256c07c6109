"""Schema definitions and validation for the input tables."""

from functools import cache

from pyspark.sql.types import StructType

_REGISTER_DDL = """
    name_last string, name_first string, key_mlbam bigint, key_retro string, key_bbref string,
    key_fangraphs bigint, mlb_played_first double, mlb_played_last double
"""

TABLE_DDL = {
    "pitches": """
        game_pk bigint, at_bat_number int, pitch_number int, game_date date, game_year int,
        game_type string, home_team string, away_team string, inning int, inning_topbot string,
        batter bigint, pitcher bigint, player_name string, stand string, p_throws string,
        balls int, strikes int, outs_when_up int, on_1b bigint, on_2b bigint, on_3b bigint,
        fielder_2 bigint, fielder_3 bigint, fielder_4 bigint, fielder_5 bigint, fielder_6 bigint,
        fielder_7 bigint, fielder_8 bigint, fielder_9 bigint,
        if_fielding_alignment string, of_fielding_alignment string,
        pitch_type string, pitch_name string, type string, description string, events string,
        des string, sv_id string,
        release_speed double, effective_speed double, release_spin double, spin_axis double,
        release_extension double, release_pos_x double, release_pos_y double, release_pos_z double,
        pfx_x double, pfx_z double, plate_x double, plate_z double, zone int,
        sz_top double, sz_bot double,
        vx0 double, vy0 double, vz0 double, ax double, ay double, az double,
        bb_type string, hit_location int, hc_x double, hc_y double, hit_distance double,
        launch_speed double, launch_angle double, launch_speed_angle int,
        estimated_ba_using_speedangle double, estimated_woba_using_speedangle double,
        woba_value double, woba_denom double, babip_value double, iso_value double,
        home_score int, away_score int, bat_score int, fld_score int,
        post_home_score int, post_away_score int, post_bat_score int,
        delta_home_win_exp double, delta_run_exp double,
        spin_dir double, spin_rate_deprecated double, break_angle_deprecated double,
        break_length_deprecated double, published_at timestamp_ltz
    """,
    "pitch_revisions": """
        revision_id bigint, revised_at timestamp_ltz, withdrawn boolean,
        game_pk bigint, at_bat_number int, pitch_number int, game_date date,
        batter bigint, pitcher bigint, pitch_type string, events string,
        estimated_ba_using_speedangle double
    """,
    "player_register": _REGISTER_DDL,
    "register_updates": f"{_REGISTER_DDL}, released_on date",
    "batting_stints": """
        playerid string, yearid int, stint int, teamid string, lgid string,
        g int, ab int, h int, hr int, bb int, so int
    """,
    "season_batting": """
        idfg bigint, season int, name string, team string,
        g int, pa int, ab int, h int, hr int, bb int, so int, war double
    """,
    "season_pitching": """
        idfg bigint, season int, name string, team string,
        g int, gs int, ip double, tbf int, h int, hr int, bb int, so int, er int
    """,
    "teams": "teamid string, yearid int, lgid string, division string, name string, park string",
    "odds": """
        odds_id bigint, source_file string, game_pk bigint, game_date date,
        home_team string, away_team string,
        openou double, closeou double, open_ou double, close_ou double,
        over_price int, under_price int
    """,
    "odds_quotes": """
        quote_id bigint, game_pk bigint, bookmaker string,
        starts_at timestamp_ltz, quoted_at timestamp_ltz, received_at timestamp_ltz,
        total_line double, over_price int, under_price int
    """,
    "lineup_cards": """
        game_pk bigint, game_date date, side string, team string, posted_at timestamp_ltz,
        slot int, player bigint
    """,
    "player_requests": """
        request_id bigint, player_role string, name_last string, name_first string,
        start_dt string, end_dt string
    """,
}

# For each declared type, the stored types that Spark can losslessly upcast to it. Timestamps
# stored without a time zone are interpreted as UTC.
_COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "float"},
    "timestamp": {"timestamp_ntz"},
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has an incompatible type."""


@cache
def schema_of(table: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(TABLE_DDL[table])


def is_deprecated(column: str) -> bool:
    """Return whether a feed column is deprecated. Such columns are optional and never stored."""
    return "deprecated" in column


def check_schema(table: str, actual_schema: StructType, *, typed: bool = True) -> None:
    """Validate ``actual_schema`` for ``table``, raising :class:`SchemaError` with all mismatches.

    Without this check, Spark would silently read a missing column as all nulls.
    """
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in schema_of(table):
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name)
        if is_deprecated(field.name):
            continue
        if actual is None:
            errors.append(f"{field.name} is missing")
        elif (
            typed
            and actual != expected
            and actual not in _COMPATIBLE_TYPES.get(expected, ())
        ):
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaError(f"Cannot read {table}: {'; '.join(errors)}")
