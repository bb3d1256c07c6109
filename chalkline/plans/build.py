"""Resumable end-to-end build, from raw inputs to labelled games, in a single command."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chalkline.plans.batters import build_batter_table, stored_batter_table
from chalkline.plans.features import build_features, feature_table
from chalkline.plans.games import get_final_scores
from chalkline.plans.labels import label_table, settle_games, store_labels
from chalkline.plans.odds import get_latest_lines, odds_table, store_odds
from chalkline.plans.pitch_store import pitch_table
from chalkline.plans.register import register_table, store_register
from chalkline.session import local_table
from chalkline.sources.readers import fingerprint_inputs, read_table
from chalkline.sources.tables import Table, check_key
from chalkline.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INPUTS = ["player_register", "pitches", "batting_stints", "odds"]


@dataclass(frozen=True)
class Step:
    """A build job. ``run`` populates ``table`` and is idempotent, so it is safe to retry."""

    job: str
    table: Table
    run: Callable[[], object]


def build_phases(store: Warehouse, data_dir: str) -> list[list[Step]]:
    """Return the steps by phase. Steps in a phase run concurrently and depend on earlier phases."""
    inputs = {name: read_table(store.spark, data_dir, name) for name in INPUTS}
    register = register_table(store)
    pitches = pitch_table(store)
    odds = odds_table(store)
    batters = stored_batter_table(store)
    features = feature_table(store)

    def store_batters() -> None:
        stints = inputs["batting_stints"]
        batters.replace(build_batter_table(pitches.read(), stints, register.read()))

    def store_labelled_games() -> None:
        scored = features.read().join(get_final_scores(pitches.read()), "game_pk")
        store_labels(
            store, settle_games(scored, get_latest_lines(odds.read())), pitches.read()
        )

    load_steps = [
        Step("register_load", register, lambda: store_register(store, data_dir)),
        Step(
            "pitch_store_load", pitches, lambda: pitches.append_new(inputs["pitches"])
        ),
        Step("ingest_odds", odds, lambda: store_odds(store, inputs["odds"])),
    ]
    agg_steps = [
        Step("batter_table", batters, store_batters),
        Step(
            "game_features",
            features,
            lambda: features.replace(build_features(pitches.read())),
        ),
    ]
    return [
        load_steps,
        agg_steps,
        [Step("label_totals", label_table(store), store_labelled_games)],
    ]


def _ensure_step_complete(store: Warehouse, step: Step, delivery: list[str]) -> int:
    """Run a step unless it already completed for this input fingerprint; return its row count."""

    def run_step() -> None:
        step.run()
        count = check_key(step.table.read(), step.table.key)
        store.save_document(
            f"built/{step.job}", {"rows": count, "folders": step.table.folders()}
        )
        log.info("Finished %s with %d rows", step.job, count)

    if store.once(f"build_{step.job}", delivery, run_step):
        return store.load_document(f"built/{step.job}")["rows"]
    log.info("Skipping %s, which has finished", step.job)
    return step.table.read().count()


def last_build_folders(store: Warehouse, job: str) -> list[str]:
    """Return the folders of a job's table as of the last build, ignoring later writes."""
    return store.load_document(f"built/{job}")["folders"]


def run_build(store: Warehouse, data_dir: str) -> list[tuple[str, int]]:
    """Run all pending steps for the current inputs and return each job's row count."""
    phases = build_phases(store, data_dir)
    fingerprint = fingerprint_inputs(store.spark, data_dir, *INPUTS)
    row_counts = []
    with ThreadPoolExecutor() as pool:
        for phase in phases:
            futures = {}
            for step in phase:
                # Wrap each step separately so that threads do not share Spark's local properties.
                thread_target = inheritable_thread_target(store.spark)(
                    _ensure_step_complete
                )
                futures[step.job] = pool.submit(thread_target, store, step, fingerprint)
            row_counts += [(job, future.result()) for job, future in futures.items()]
    return row_counts


def build_all_tables(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Build all core tables from the raw inputs and return their row counts.

    Nothing is written until all inputs pass schema validation. A job is marked complete once its
    table's key is validated, and only for the input files it read: rerunning resumes the build,
    while changed inputs rerun every job.
    """
    row_counts = run_build(Warehouse(spark, warehouse), data_dir)
    return local_table(spark, row_counts, "job string, row_count bigint")
