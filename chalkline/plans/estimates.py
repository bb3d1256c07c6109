"""Approximate aggregates from fixed-size sketches, avoiding the shuffle cost of exact results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.operators.trailing import days_before
from chalkline.plans.feed import distinct_pitches, season, with_xba
from chalkline.plans.form import LOOKBACK_DAYS
from chalkline.sources.readers import read_pitches

# At this width, every value is within 0.004 of its bin centre.
XBA_BIN_WIDTH = 1 / 128

QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
QUANTILE_MEASURES = ["release_speed", "release_spin", "pfx_x", "pfx_z"]

# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Sketches with 2^15 registers have a standard error of about 0.6%.
SKETCH_LOG_REGISTERS = 15
SKETCH_MERGE_GROUPS = 128


def _median_bin(bins_col: str, total_col: str) -> Column:
    """Return the bin containing the median, given a sorted array of ``(bin, count)``."""

    def accumulate(acc: Column, entry: Column) -> Column:
        next_acc = entry.withField("count", acc["count"] + entry["count"])
        return F.when(2 * acc["count"] >= F.col(total_col), acc).otherwise(next_acc)

    initial = F.expr("named_struct('bin', CAST(NULL AS double), 'count', 0L)")
    return F.aggregate(bins_col, initial, accumulate)["bin"]


def approx_pitcher_form(
    spark: SparkSession, data_dir: str, *, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Estimate each pitcher's trailing median xBA allowed for every day they pitched.

    The estimate is within 0.004 of the lower median. Each pitcher-day is reduced to a histogram
    whose size is bounded regardless of pitch count, so hot keys need no special handling.
    """
    pitches = with_xba(read_pitches(spark, data_dir))
    keys = ["pitcher", "game_date"]
    nearest_bin = F.rint(F.col("xba") / XBA_BIN_WIDTH).alias("bin")
    batted_balls = distinct_pitches(pitches.dropna(subset=["xba"]), *keys, nearest_bin)
    entry = F.when(F.isnotnull("bin"), F.struct("bin", "count"))
    histograms = (
        batted_balls.unionByName(pitches.select(*keys), allowMissingColumns=True)
        .groupBy(*keys, "bin")
        .agg(F.count("bin").alias("count"))
        .groupBy(*keys)
        .agg(F.sum("count").alias("balls"), F.collect_list(entry).alias("bins"))
    )
    lookback_window = days_before(["pitcher"], lookback_days)
    merged_histograms = histograms.select(
        *keys,
        F.coalesce(F.sum("balls").over(lookback_window), F.lit(0)).alias("xba_count"),
        F.sort_array(F.flatten(F.collect_list("bins").over(lookback_window))).alias(
            "bins"
        ),
    )
    estimate = _median_bin("bins", "xba_count") * XBA_BIN_WIDTH
    return merged_histograms.select(*keys, "xba_count", estimate.alias("xba"))


def approx_pitch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed, spin and movement quantiles by pitch type and season.

    Each task sketches its own rows and only the sketches are merged, so skew from fastballs (a
    third of all pitches) is not a bottleneck.
    """
    pitches = read_pitches(spark, data_dir).dropna(subset=["pitch_type"])

    def summarize_measure(measure: str) -> Column:
        quantiles = F.percentile_approx(
            measure, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        count = F.count(measure).alias("value_count")
        return F.struct(
            F.lit(measure).alias("measure"), count, quantiles.alias("found")
        )

    return (
        distinct_pitches(pitches, season(), "pitch_type", *QUANTILE_MEASURES)
        .groupBy("season", "pitch_type")
        .agg(F.array(*map(summarize_measure, QUANTILE_MEASURES)).alias("measures"))
        .select("season", "pitch_type", F.inline("measures"))
        .filter(F.col("value_count") > 0)
        .withColumns({name: F.get("found", i) for i, name in enumerate(QUANTILES)})
        .drop("found")
    )


def approx_distinct_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct batter, pitcher and matchup counts per month, per year and overall.

    The feed is scanned once into monthly HyperLogLog sketches, which roll up to the longer periods.
    """
    sketch_cols = {
        "batters": F.col("batter"),
        "pitchers": F.col("pitcher"),
        "matchups": F.xxhash64("pitcher", "batter"),
    }
    # Merge sketches in two stages so that no task receives one from every file of a month.
    month = F.trunc("game_date", "month").alias("month")
    monthly_sketches = (
        read_pitches(spark, data_dir)
        .select(month, "batter", "pitcher")
        .withColumn("merge_group", F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("month", "merge_group")
        .agg(
            *[
                F.hll_sketch_agg(c, SKETCH_LOG_REGISTERS).alias(n)
                for n, c in sketch_cols.items()
            ]
        )
    )
    month_str = F.col("month").cast("string")
    periods = F.array(month_str.substr(1, 7), month_str.substr(1, 4), F.lit("all"))
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ]
        )
    )
