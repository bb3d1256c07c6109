"""Player identity resolution: look up players by name and link their ids across sources."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.functions.names import NAME_KEY, is_known_id, name_key, split_name
from chalkline.operators.components import connected_components
from chalkline.operators.skew import HotKeys, find_hot_keys, salted_join
from chalkline.plans.register import scan_register
from chalkline.session import local_table
from chalkline.sources.readers import read_table

ID_COLUMNS = ["key_mlbam", "key_retro", "key_bbref", "key_fangraphs"]


def build_name_lookup(register: DataFrame) -> DataFrame:
    """Return the distinct pairs of normalized name and known feed id in the raw register."""
    valid_records = register.filter(is_known_id("key_mlbam"))
    return valid_records.select(*name_key(), "key_mlbam").dropna().distinct()


def _join_by_name(
    people: DataFrame, records: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Left join on the normalized name, handling skew from common names on either side."""
    keyed = people.select("*", *name_key())
    if not hot_keys:
        return salted_join(keyed, records, NAME_KEY, "left").drop(*NAME_KEY)
    matched = salted_join(records, keyed, NAME_KEY, hot=hot_keys)
    unmatched = salted_join(
        keyed, records.select(*NAME_KEY).distinct(), NAME_KEY, "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).drop(*NAME_KEY)


def _find_hot_names(register: DataFrame) -> HotKeys:
    return find_hot_keys(register.select(*name_key()).dropna(), NAME_KEY)


def match_names(people: DataFrame, register: DataFrame, id_column: str) -> DataFrame:
    """Add the feed id as ``id_column``, with one row per name match and null if unmatched."""
    name_lookup = build_name_lookup(register).withColumnRenamed("key_mlbam", id_column)
    return _join_by_name(people, name_lookup, _find_hot_names(register))


def lookup_player_ids(
    spark: SparkSession,
    data_dir: str,
    *,
    name_last: str | None = None,
    name_first: str | None = None,
) -> DataFrame:
    """Look up all four ids for each requested name, returning one row per match.

    Pass a single name, or omit it to process all of ``player_requests``. An unmatched name returns
    one row with ``matches`` set to 0. Ids come unchanged from the raw register, including
    placeholders.
    """
    if name_last and name_first:
        schema = "request_id bigint, name_last string, name_first string"
        requests = local_table(spark, [(0, name_last, name_first)], schema)
    elif name_last or name_first:
        raise ValueError("One lookup needs both name_last and name_first.")
    else:
        requests = read_table(spark, data_dir, "player_requests")
    register = scan_register(spark, data_dir)
    hot_keys = _find_hot_names(register)
    records = (
        register.select(*name_key(), *ID_COLUMNS).dropna(subset=NAME_KEY).distinct()
    )
    counts = records.groupBy(*NAME_KEY).agg(F.count("*").alias("matches"))
    joined = _join_by_name(
        requests, salted_join(records, counts, NAME_KEY, hot=hot_keys), hot_keys
    )
    return joined.fillna(0, ["matches"]).select("request_id", "matches", *ID_COLUMNS)


def leaderboard_id_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each batting leaderboard row to a feed id, by id and by name, and compare the results.

    Id matches take precedence; the name is a fallback when the id has no match. The two match sets
    are equal when both are the size of their intersection, so matches are only counted and never
    collected per row.
    """
    row_key = ["season", "idfg"]
    leaderboard = read_table(spark, data_dir, "season_batting").withColumns(
        split_name("name")
    )
    leaderboard = leaderboard.select(*row_key, "name_first", "name_last", *name_key())
    register = scan_register(spark, data_dir)
    name_lookup = build_name_lookup(register)
    id_lookup = (
        register.filter(is_known_id("key_mlbam") & is_known_id("key_fangraphs"))
        .select(F.col("key_fangraphs").alias("idfg"), "key_mlbam")
        .distinct()
    )

    def summarize_matches(matches: DataFrame, keys: list[str], label: str) -> DataFrame:
        aggregates = F.count("*").alias(f"{label}_matches"), F.min("key_mlbam").alias(
            f"by_{label}"
        )
        return matches.groupBy(*keys).agg(*aggregates)

    shared_matches = leaderboard.join(id_lookup, "idfg").join(
        name_lookup, ["key_mlbam", *NAME_KEY]
    )
    joined = (
        salted_join(
            leaderboard,
            summarize_matches(name_lookup, NAME_KEY, "name"),
            NAME_KEY,
            "left",
        )
        .join(summarize_matches(id_lookup, ["idfg"], "id"), "idfg", "left")
        .join(summarize_matches(shared_matches, row_key, "shared"), row_key, "left")
        .fillna(0, ["id_matches", "name_matches", "shared_matches"])
    )
    n_id = F.col("id_matches")
    n_name = F.col("name_matches")
    n_shared = F.col("shared_matches")
    feed_id = F.when(n_id == 1, F.col("by_id")).when(
        (n_id == 0) & (n_name == 1), F.col("by_name")
    )
    return joined.select(
        *row_key,
        "name_first",
        "name_last",
        n_id,
        n_name,
        feed_id.alias("key_mlbam"),
        ((n_shared > 0) & (n_shared == n_id) & (n_shared == n_name)).alias(
            "routes_agree"
        ),
    )


def _namespaced_id(column: str) -> Column:
    """Return the id as a string qualified by its source system, or null if it is unknown."""
    is_known = is_known_id(column) if column == "key_fangraphs" else F.col(column) != ""
    return F.when(
        is_known, F.concat(F.col(column).cast("string"), F.lit(f" in {column}"))
    )


def cluster_identities(register: DataFrame) -> DataFrame:
    """Map each known feed id to the lowest feed id and feed id count of its connected component.

    A record's graph node is its feed id, falling back to its first other id. Feed ids sort first,
    so each component's root is the canonical id. Records that share an id are linked to the lowest
    node rather than pairwise, which keeps the edge count linear in the number of records.
    """
    feed_id = F.when(is_known_id("key_mlbam"), F.col("key_mlbam"))
    other_ids = [_namespaced_id(column) for column in ID_COLUMNS[1:]]
    node = F.struct(
        feed_id.isNull().alias("lacks_feed_id"),
        feed_id.alias("feed_id"),
        F.when(feed_id.isNull(), F.coalesce(*other_ids)).alias("other_id"),
    )
    node_ids = register.select(
        node.alias("node"), F.explode(F.array(*other_ids)).alias("id")
    )
    node_ids = node_ids.dropna(subset=["id"])
    shared = (
        node_ids.groupBy("id")
        .agg(F.min("node").alias("other"), F.max("node").alias("highest"))
        .filter(F.col("other") != F.col("highest"))
    )
    edges = salted_join(
        node_ids.distinct(), shared, ["id"], hot=find_hot_keys(node_ids, ["id"])
    )
    roots = connected_components(edges).select(
        F.col("node.feed_id").alias("key_mlbam"),
        F.col("root.feed_id").alias("person_id"),
    )
    roots = roots.dropna(subset=["key_mlbam"])

    # Only ids linked to a lower id appear in roots, so add 1 to count the root itself.
    cluster_sizes = roots.groupBy("person_id").agg(
        (F.count("*") + 1).alias("linked_ids")
    )
    clusters = salted_join(roots, cluster_sizes, ["person_id"]).unionByName(
        cluster_sizes.withColumn("key_mlbam", F.col("person_id"))
    )
    known_ids = register.filter(is_known_id("key_mlbam")).select("key_mlbam").distinct()
    return known_ids.join(clusters, "key_mlbam", "left").select(
        "key_mlbam",
        F.coalesce("person_id", "key_mlbam").alias("person_id"),
        F.coalesce("linked_ids", F.lit(1)).alias("linked_ids"),
    )


def player_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one ``person_id`` to all register records transitively linked by shared ids."""
    return cluster_identities(scan_register(spark, data_dir))
