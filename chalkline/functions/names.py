"""Column expressions for player names and ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel the player register uses for an unknown integer id.
UNKNOWN_ID = -1

NAME_KEY = ["last_key", "first_key"]


def is_known_id(column: str) -> Column:
    """Return a filter that excludes null and ``UNKNOWN_ID`` integer ids."""
    return F.col(column) != UNKNOWN_ID


def name_key() -> list[Column]:
    """Return the join key columns for names. Case is ignored; accents and spaces are not."""
    return [
        F.lower("name_last").alias("last_key"),
        F.lower("name_first").alias("first_key"),
    ]


def split_name(column: str) -> dict[str, Column]:
    """Split a leaderboard's "First Last" name into ``name_first`` and ``name_last``.

    The surname is the second word, so "Ana de Leon" is looked up as "de" and a one-word name has a
    null surname. ``leaderboard_id_crosswalk`` shows how often this causes a mismatch.
    """
    words = F.split(column, " ")
    return {"name_first": F.get(words, 0), "name_last": F.get(words, 1)}
