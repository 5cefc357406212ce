"""Check the generic operators against brute force, on both small- and large-input code paths."""

from collections import defaultdict
from random import Random
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from staylake.operators.checkpoints import materialize, coalesce_checkpoint
from staylake.operators.components import with_component
from staylake.operators.joins import skew_aware_join
from staylake.operators.profiling import DataQualityError, require_primary_key
from staylake.operators.ranking import with_rank
from staylake.operators.regression import fit_least_squares
from staylake.operators.sequences import with_previous
from staylake.operators.skyline import skyline
from staylake.operators.summaries import summarize
from tests.support import (
    assert_same_rows,
    find_connected_components,
    group_by_label,
    collect_rows,
    create_df,
    collect_sorted_tuples,
    with_low_size_thresholds,
)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_aware_join_matches_plain_join(any_size, how):
    keys = [1] * 90 + [None] * 40 + list(range(20))
    skewed_df = create_df(any_size, "key int, number int", zip(keys, range(len(keys))))
    lookup_df = create_df(
        any_size, "key int, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert collect_sorted_tuples(
        skew_aware_join(skewed_df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "detail", ["id", "map('copy', 1)"], ids=["distinct rows", "copies"]
)
def test_skew_aware_join_spreads_hot_key_across_partitions(spark, detail):
    session = with_low_size_thresholds(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(0, 3000, numPartitions=100).selectExpr(
        "1L AS key", f"{detail} AS detail"
    )
    joined_df = skew_aware_join(skewed_df, session.range(5).toDF("key"), ["key"])
    partition_sizes = collect_sorted_tuples(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes)[0] < 3000 / 4


def test_summarize_computes_exact_medians(any_size):
    rng = Random(1)
    values = {
        "single": [4.0],
        "even": [1.0, 2.0, 10.0, 11.0],
        "ties": [5.0] * 50 + [7.0] * 50,
        "wide": [rng.gauss(0, 1) * 10 ** rng.randrange(6) for _ in range(301)],
        "narrow": [100 + rng.random() / 1000 for _ in range(200)],
    }
    rows = [(name, value) for name, group in values.items() for value in group]
    df = create_df(any_size, "name string, x double", rows)
    assert_same_rows(
        collect_rows(summarize(df, ["name"], "x", count_as="size")),
        (
            {
                "name": name,
                "size": len(group),
                "avg_x": fmean(group),
                "median_x": median(group),
            }
            for name, group in values.items()
        ),
    )


def test_tied_rows_share_a_rank(any_size):
    rng = Random(2)
    rows = [(rng.randrange(-20, 20) / 4, rng.randrange(3)) for _ in range(200)]
    df = create_df(any_size, "score double, evidence int", rows)
    expected = sorted((*row, 1 + sum(other > row for other in rows)) for row in rows)
    assert (
        collect_sorted_tuples(with_rank(df, ["score", "evidence"], "rank")) == expected
    )


def test_connected_components_handle_long_chains_and_large_star_graphs(any_size):
    rng = Random(3)
    chain = rng.sample(range(120), 120)
    star_edges = [(-1, leaf) for leaf in range(200, 260)]
    random_edges = [
        (rng.randrange(300, 360), rng.randrange(300, 360)) for _ in range(30)
    ]
    edges = [*zip(chain, chain[1:]), *star_edges, *random_edges, (400, 400)]
    edges_df = create_df(any_size, "one bigint, other bigint", [*edges, (5, None)])
    labelled_df = with_component(any_size.range(-1, 410), "id", edges_df)
    assert group_by_label(
        collect_sorted_tuples(labelled_df)
    ) == find_connected_components(range(-1, 410), edges)


def test_skyline_returns_exactly_the_non_dominated_rows(any_size):
    rng = Random(4)
    rows = []
    for _ in range(300):
        merit = rng.randrange(6)
        level = rng.choice([0, 1, 63, 64, 65, 127, 128, 200])
        cost = merit + level // 30 + rng.randrange(3)
        rows.append((rng.randrange(2), cost, merit, level))

    def dominates(other: tuple, row: tuple) -> bool:
        no_worse = other[1] <= row[1] and other[2] >= row[2] and other[3] >= row[3]
        return other[0] == row[0] and no_worse and other != row

    df = create_df(any_size, "kind int, cost int, merit int, level int", rows)
    expected = sorted(
        row for row in rows if not any(dominates(other, row) for other in rows)
    )
    assert (
        collect_sorted_tuples(skyline(df, ["kind"], "cost", "merit", "level", 200))
        == expected
    )


def test_previous_value_is_carried_across_empty_periods(spark):
    rng = Random(5)
    rows = [
        (key, time // 10, time, rng.choice([None, time]))
        for key in range(3)
        for time in sorted(rng.sample(range(200), 25))
    ]
    previous_by_key = defaultdict(lambda: None)
    expected = []
    for row in rows:
        expected.append((*row, previous_by_key[row[0]]))
        previous_by_key[row[0]] = row[3]
    df = create_df(spark, "key int, period int, time int, x int", rows)
    assert (
        collect_sorted_tuples(with_previous(df, ["key"], "period", "time", "x"))
        == expected
    )


def test_least_squares_returns_fit_only_when_solution_is_unique(spark):
    rows = [(x, x * x, 3 * x + 1, 7, 2 + 3 * x - x * x) for x in range(9)]
    df = create_df(spark, "x int, square int, tripled int, constant int, y int", rows)
    coefficients = dict(
        collect_sorted_tuples(
            fit_least_squares(df, "y", ["x", "square"]), "term", "coefficient"
        )
    )

    assert coefficients == pytest.approx({"intercept": 2, "x": 3, "square": -1})
    assert fit_least_squares(df, "y", ["x", "tripled"]).isEmpty()
    assert fit_least_squares(df, "y", ["x", "constant"]).isEmpty()
    assert collect_sorted_tuples(
        fit_least_squares(df, "constant", ["x"]), "r_squared"
    ) == [(None,), (None,)]


@pytest.mark.parametrize(
    "rows", [[(1, 1), (1, 1)], [(1, 1), (2, None)]], ids=["repeated", "null"]
)
def test_duplicate_or_null_primary_key_raises(spark, rows):
    with pytest.raises(DataQualityError, match="Not a key"):
        require_primary_key(create_df(spark, "a int, b int", rows), ["a", "b"])


def test_checkpoint_partition_count_scales_with_data_size(spark):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    checkpoint_df = materialize(session.range(1000, numPartitions=5 * cores))
    assert coalesce_checkpoint(checkpoint_df).rdd.getNumPartitions() == cores
    assert collect_sorted_tuples(
        coalesce_checkpoint(checkpoint_df)
    ) == collect_sorted_tuples(checkpoint_df)

    session.conf.set("spark.sql.files.maxPartitionBytes", "64")
    assert coalesce_checkpoint(checkpoint_df).rdd.getNumPartitions() == 5 * cores
    assert (
        collect_sorted_tuples(coalesce_checkpoint(materialize(session.range(0)))) == []
    )
