"""Corpus-wide deduplication of runs of lines, using winnowing over line hashes.

The minimum line hash in each window of ``min_run`` lines is a fingerprint, so two identical runs of
that length are guaranteed to share one (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Each
occurrence of a fingerprint is joined to its first occurrence, and the match is extended in both
directions. Its context may also match an occurrence other than the first, so occurrences that do
not match in full are grouped by their surrounding runs. No step needs an all-pairs comparison.

Winnowing cannot detect duplicates shorter than its window. An optional exact pass over the
remaining lines removes every occurrence of a line after the first.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.llm.corpus import (
    WHITESPACE_CHARS,
    DOCUMENT_KEY,
    select_keyed_documents,
    evaluate_once,
)
from staylake.llm.steps import checkpoint_and_free_shuffles


def delete_repeated_lines(
    docs: DataFrame, min_run: int = 3, single_lines: bool = False
) -> DataFrame:
    """Delete every run of ``min_run`` or more lines that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or higher up in the same one, always
    based on the original input. Lines are trimmed before comparison. Blank lines neither count
    towards nor break a run, and are removed only inside a deleted run. Set ``single_lines`` to also
    delete shorter duplicates, e.g. when lines are whole paragraphs or boilerplate is a single line.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines``,
    ``removed_lines`` (zero-based line numbers), ``n_in_runs`` (the number of non-blank lines removed
    in such runs) and ``others``, a struct of all other columns. Null text stays null and, like empty
    text, has no lines. Documents with a null id are ordered last. Rows with the same id and text
    are treated as one document and get the same result.
    """
    if min_run < 1:
        raise ValueError("min_run must be at least 1")
    passthrough_cols = (
        f"`{name.replace('`', '``')}`" for name in docs.drop("doc_id", "text").columns
    )
    docs = select_keyed_documents(docs, F.struct(*passthrough_cols).alias("others"))

    matches = checkpoint_and_free_shuffles(
        _extend_matches(
            checkpoint_and_free_shuffles(_winnow_fingerprints(docs, min_run))
        )
    )
    duplicates = _find_runs_matching_earliest(matches, min_run)
    if min_run > 1:
        duplicates = duplicates.union(_find_runs_matching_others(matches, min_run))
    runs = checkpoint_and_free_shuffles(
        duplicates.groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("first", "last")).alias("runs"))
        .withColumn("n_in_runs", F.size(_covered_lines(F.col("runs"))))
    )
    if single_lines:
        runs = checkpoint_and_free_shuffles(_add_single_line_runs(docs, runs))
    return _delete_runs(docs.join(runs.hint("merge"), DOCUMENT_KEY, "left"))


def _line_hashes() -> Column:
    """Hash each non-blank line."""
    hashes = F.transform(
        F.split("text", "\n"), lambda line: F.xxhash64(_trim_line(line))
    )
    return F.array_remove(hashes, F.xxhash64(F.lit("")))


def _winnow_fingerprints(docs: DataFrame, min_run: int) -> DataFrame:
    """Return each window's minimum hash, its position and the hashes around it, nearest first."""
    context_size = min_run - 1

    def winnow(hashes: Column) -> Column:
        def find_min_index(start: Column) -> Column:
            window = F.slice(hashes, start + 1, min_run)
            return (start + F.array_position(window, F.array_min(window)) - 1).cast(
                "int"
            )

        def build_fingerprint(index: Column) -> Column:
            n_above = F.least(index, F.lit(context_size))
            return F.struct(
                hashes[index].alias("fingerprint"),
                F.struct(*DOCUMENT_KEY, index.alias("line")).alias("at"),
                F.reverse(F.slice(hashes, index + 1 - n_above, n_above)).alias("above"),
                F.slice(hashes, index + 2, context_size).alias("below"),
            )

        starts = F.when(
            F.size(hashes) > context_size,
            F.sequence(F.lit(0), F.size(hashes) - min_run),
        )
        return F.transform(
            F.array_distinct(F.transform(starts, find_min_index)), build_fingerprint
        )

    return docs.select(F.inline(evaluate_once(_line_hashes(), winnow)))


def _extend_matches(fingerprints: DataFrame) -> DataFrame:
    """Count the lines ``up`` and ``down`` for which each later occurrence matches the first."""

    def count_matching_lines(side: str) -> Column:
        is_equal = F.zip_with(
            side,
            f"earliest.{side}",
            lambda current, earliest: current.eqNullSafe(earliest),
        )
        return (F.array_position(F.array_append(is_equal, False), False) - 1).cast(
            "int"
        )

    return _join_to_first_occurrence(
        fingerprints, "fingerprint", "above", "below"
    ).select(
        *fingerprints.columns,
        count_matching_lines("above").alias("up"),
        count_matching_lines("below").alias("down"),
    )


def _find_runs_matching_earliest(matches: DataFrame, min_run: int) -> DataFrame:
    return matches.where(F.col("up") + 1 + F.col("down") >= min_run).select(
        "at.doc",
        "at.variant",
        (F.col("at.line") - F.col("up")).alias("first"),
        (F.col("at.line") + F.col("down")).alias("last"),
    )


def _find_runs_matching_others(matches: DataFrame, min_run: int) -> DataFrame:
    """Find duplicate runs among occurrences whose context differs from the first occurrence's.

    The remaining occurrences can be skipped: any run that matches them also matches the first.
    """
    context = F.concat(F.reverse("above"), F.array("fingerprint"), "below")
    start_line = F.col("at.line") - F.size("above") + F.col("shift")
    windows = (
        matches.where(
            (F.col("up") < F.size("above")) | (F.col("down") < F.size("below"))
        )
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.size(context) - min_run)))
        .select(
            F.slice(context, F.col("shift") + 1, min_run).alias("run"),
            F.col("at").withField("line", start_line).alias("at"),
        )
    )
    return _join_to_first_occurrence(windows, "run").select(
        "at.doc",
        "at.variant",
        F.col("at.line").alias("first"),
        (F.col("at.line") + min_run - 1).alias("last"),
    )


def _add_single_line_runs(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Add each duplicate line outside the existing runs as a single-line run.

    A run never contains a line's first occurrence, so lines in runs need not be compared again.
    """
    hashes = F.col("hashes")
    covered_indices = F.coalesce(
        _covered_lines(F.col("runs")), F.array().cast("array<int>")
    )
    remaining_lines = F.transform(
        F.array_except(F.transform(hashes, lambda _, index: index), covered_indices),
        lambda index: F.struct(
            hashes[index].alias("hash"),
            F.struct(*DOCUMENT_KEY, index.alias("line")).alias("at"),
        ),
    )
    hashed_docs = docs.select(*DOCUMENT_KEY, _line_hashes().alias("hashes"))
    lines = checkpoint_and_free_shuffles(
        hashed_docs.join(runs.hint("merge"), DOCUMENT_KEY, "left").select(
            F.inline(remaining_lines)
        )
    )
    single_line_run = F.array(
        F.struct(F.col("at.line").alias("first"), F.col("at.line").alias("last"))
    )
    duplicate_lines = _join_to_first_occurrence(lines, "hash").select(
        "at.doc", "at.variant", single_line_run.alias("runs")
    )
    return (
        runs.unionByName(duplicate_lines, allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.flatten(F.collect_set("runs")).alias("runs"),
            F.max("n_in_runs").alias("n_in_runs"),
        )
    )


def _join_to_first_occurrence(
    occurrences: DataFrame, key: str, *extra_cols: str
) -> DataFrame:
    """Join each later occurrence of a key to its first occurrence (``earliest``).

    Checkpointing the aggregate first lets Spark split a skewed join key across many tasks.
    """
    earliest = checkpoint_and_free_shuffles(
        occurrences.groupBy(key)
        .agg(
            F.min(F.struct("at", *extra_cols)).alias("earliest"),
            F.count("*").alias("positions"),
        )
        .where(F.col("positions") > 1)
    )
    return occurrences.join(earliest.hint("merge"), key).where(
        F.col("at") > F.col("earliest.at")
    )


def _delete_runs(docs: DataFrame) -> DataFrame:
    """Remove each document's ``runs`` from its text. Run bounds index non-blank lines only."""

    def remove_lines(lines: Column) -> Column:
        line_numbers = F.sequence(F.lit(0), F.size(lines) - 1)
        removed_numbers = evaluate_once(
            F.filter(line_numbers, lambda number: _trim_line(lines[number]) != ""),
            lambda non_blank_numbers: _line_numbers(F.col("runs"), non_blank_numbers),
        )
        remaining_lines = F.transform(
            F.array_except(line_numbers, removed_numbers), lambda number: lines[number]
        )
        return F.struct(
            F.array_join(remaining_lines, "\n").alias("text"),
            removed_numbers.alias("removed"),
        )

    unchanged = F.struct("text", F.array().cast("array<int>").alias("removed"))
    result = F.when(F.col("runs").isNull(), unchanged).otherwise(
        evaluate_once(F.split("text", "\n"), remove_lines)
    )
    n_lines = F.when(F.col("text") != "", F.size(F.split("text", "\n"))).otherwise(0)
    return docs.withColumns({"n_lines": n_lines, "outcome": result}).select(
        "doc_id",
        "outcome.text",
        F.col("n_lines").cast("bigint"),
        F.col("outcome.removed").alias("removed_lines"),
        F.zeroifnull("n_in_runs").cast("bigint").alias("n_in_runs"),
        "others",
    )


def _covered_lines(runs: Column) -> Column:
    """Return the distinct line indices covered by the runs."""
    ranges = F.transform(runs, lambda run: F.sequence(run["first"], run["last"]))
    return F.array_distinct(F.flatten(ranges))


def _line_numbers(runs: Column, non_blank_numbers: Column) -> Column:
    """Map runs to sorted original line numbers, including blanks between two covered lines."""

    def include_blank_lines(indices: Column) -> Column:
        def expand_line(index: Column, array_pos: Column) -> Column:
            is_next_covered = F.get(indices, array_pos + 1) == index + 1
            last = F.when(is_next_covered, non_blank_numbers[index + 1] - 1).otherwise(
                non_blank_numbers[index]
            )
            return F.sequence(non_blank_numbers[index], last)

        return F.flatten(F.transform(indices, expand_line))

    return evaluate_once(F.sort_array(_covered_lines(runs)), include_blank_lines)


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE_CHARS))
