"""Deduplicate runs of lines across the corpus by winnowing line hashes.

A *window* is the shortest run that starts or ends at a given line and has ``min_lines`` lines or
``min_words`` words. The minimum line hash in each window is its fingerprint (Schleimer et al.,
"Winnowing: Local Algorithms for Document Fingerprinting", 2003), so two copies of a run that long
are guaranteed to share one. Positions are joined on shared fingerprints, and each match is extended
in both directions. Together, the extended matches cover every line of a duplicate run.

Positions are never compared pairwise. Each extended match is hashed and an aggregation finds its
first occurrence, so a line that appears in every document costs no more than any other.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkline.llm.corpus import NON_SPACE, SPACE, bind, array_indices, read_corpus
from chalkline.session import materialize_sized

MIN_LINES = 3
MIN_WORDS = 50

_WHITESPACE_CHARS = " \t\x0b\x0c\r"
_DOCUMENT_KEY = ["doc_id", "version"]


def drop_repeated_runs(
    docs: DataFrame, *, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove duplicate runs of lines from ``text``, and add ``n_lines`` and ``n_removed``.

    A line is removed if it is part of a long enough run that also starts earlier, either in a
    document with a lower ``doc_id`` or in the same document. The first occurrence is always kept.
    Lines are trimmed for comparison. Blank lines are ignored when matching, and are removed if the
    lines on both sides are removed.

    Every row is returned. Null text stays null, and fully duplicated text becomes empty. Rows with
    a null id are excluded from matching. Duplicate rows count as one document, and different texts
    with the same id are ordered by hash. Other columns pass through, unless an added column of the
    same name overwrites them.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("A window needs at least one line and one word.")
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("version"), F.struct("*").alias("row")
    )
    lines = F.split("row.text", "\n")
    texts = rows.filter(F.col("doc_id").isNotNull()).select(
        *_DOCUMENT_KEY, lines.alias("lines")
    )
    duplicates = _find_duplicate_lines(
        _extend_matches(materialize_sized(_winnow(texts, min_lines, min_words)))
    )

    removed = F.col("removed")
    retained = F.transform(
        F.array_except(array_indices("lines"), removed), lambda at: F.col("lines")[at]
    )
    text = F.when(removed.isNull(), F.col("row.text")).otherwise(
        F.array_join(retained, "\n")
    )
    row = (
        F.col("row")
        .withField(
            "n_lines", _size_or_zero(F.when(F.col("row.text") != "", F.col("lines")))
        )
        .withField("n_removed", _size_or_zero(removed))
        .withField("text", text)
    )
    # Duplicates grow with the corpus, so use a sort-merge join even when they could be broadcast.
    return (
        rows.join(duplicates.hint("merge"), _DOCUMENT_KEY, "left")
        .withColumn("lines", lines)
        .withColumn("removed", F.flatten(F.transform(removed, _with_blanks_after)))
        .select(row.alias("row"))
        .select("row.*")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus with duplicate runs of at least 3 lines or 50 words removed."""
    return drop_repeated_runs(read_corpus(spark, data_dir).select("doc_id", "text"))


def _size_or_zero(array: Column) -> Column:
    return F.coalesce(F.array_size(array), F.lit(0)).cast("long")


def _with_blanks_after(number: Column, at: Column) -> Column:
    """Return a removed line's number, plus those up to the next removed line if all are blank."""
    gap_end = F.coalesce(F.get("removed", at + 1) - 1, number)
    has_text = F.exists(
        F.slice("lines", number + 2, gap_end - number), lambda x: x.rlike(NON_SPACE)
    )
    return F.sequence(number, F.when(has_text, number).otherwise(gap_end))


def _winnow(texts: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return one row per fingerprint line, with its hash and the windows that selected it."""

    def build_line_struct(line: Column, number: Column) -> Column:
        return F.struct(
            F.xxhash64(F.btrim(line, F.lit(_WHITESPACE_CHARS))).alias("hash"),
            number.alias("number"),
            _capped_word_count(line, min_words).alias("words"),
        )

    def is_window(run: Column) -> Column:
        n_words = F.aggregate(run["words"], F.lit(0), lambda acc, x: acc + x)
        return (F.size(run) == min_lines) | (n_words >= min_words)

    def find_shortest_window(
        slice_run: Callable[[Column], Column], max_length: Column
    ) -> Column:
        runs = F.transform(
            F.sequence(F.lit(1), F.least(max_length, F.lit(min_lines))), slice_run
        )
        return F.get(F.filter(runs, is_window), 0)

    def find_window_starting_at(_: Column, at: Column) -> Column:
        return find_shortest_window(
            lambda n: F.slice("filled", at + 1, n), F.size("filled") - at
        )

    def find_window_ending_at(_: Column, at: Column) -> Column:
        """Return the window ending here, or null if its first line starts the same window."""
        window = find_shortest_window(
            lambda n: F.slice("filled", at + 2 - n, n), at + 1
        )
        return bind(
            window,
            lambda run: F.when(is_window(F.slice(run, 1, F.array_size(run) - 1)), run),
        )

    def select_min_line(window: Column) -> Column:
        return F.struct(F.array_min(window).alias("lowest"), window.alias("window"))

    def build_fingerprint(selection: Column, at: Column) -> Column:
        """Group the windows that selected the same line, which are adjacent after sorting."""
        min_line = selection["lowest"]
        candidates = F.slice("choices", at + 1, 2 * min_lines)
        line_windows = F.filter(candidates, lambda other: other["lowest"] == min_line)[
            "window"
        ]
        is_first = ~min_line.eqNullSafe(F.get("choices", at - 1)["lowest"])
        position = F.struct(
            min_line["hash"].alias("fingerprint"), line_windows.alias("around")
        )
        return F.when(is_first, position)

    non_blank = F.filter(
        F.transform("lines", build_line_struct), lambda line: line["words"] > 0
    )
    windows = F.concat(
        F.transform("filled", find_window_starting_at),
        F.transform("filled", find_window_ending_at),
    )
    return (
        texts.select(*_DOCUMENT_KEY, non_blank.alias("filled"))
        .withColumn(
            "choices",
            F.sort_array(F.transform(F.array_compact(windows), select_min_line)),
        )
        .select(
            *_DOCUMENT_KEY,
            F.inline(F.array_compact(F.transform("choices", build_fingerprint))),
        )
    )


def _capped_word_count(line: Column, limit: int) -> Column:
    """Count the words in a line, up to ``limit``."""
    n_words = F.size(
        F.split(F.btrim(line, F.lit(_WHITESPACE_CHARS)), f"{SPACE}+", limit)
    )
    return F.when(line.rlike(NON_SPACE), n_words).otherwise(0)


def _extend_matches(positions: DataFrame) -> DataFrame:
    """Expand each occurrence of a repeated fingerprint into the runs of lines surrounding it."""
    repeated = (
        positions.groupBy("fingerprint")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    joined = positions.join(materialize_sized(repeated), "fingerprint")
    runs = joined.select(*_DOCUMENT_KEY, F.explode("around").alias("run")).select(
        F.xxhash64("run.hash").alias("content"),
        F.struct(*_DOCUMENT_KEY, F.array_min("run.number").alias("first")).alias(
            "position"
        ),
        F.array_max("run.number").alias("last"),
    )
    return materialize_sized(runs)


def _find_duplicate_lines(runs: DataFrame) -> DataFrame:
    """Return, per document, the line numbers covered by runs that have an earlier occurrence."""
    earliest = materialize_sized(
        runs.groupBy("content").agg(F.min("position").alias("earliest"))
    )
    duplicate_runs = runs.join(earliest, "content").filter(
        F.col("position") > F.col("earliest")
    )
    line_numbers = F.explode(F.sequence("position.first", "last")).alias("number")
    lines = duplicate_runs.select("position.doc_id", "position.version", line_numbers)
    removed = F.sort_array(F.collect_set("number")).alias("removed")
    return materialize_sized(lines.groupBy(*_DOCUMENT_KEY).agg(removed))
