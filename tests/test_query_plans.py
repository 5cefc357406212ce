"""Check the physical plan properties that determine how the jobs scale to large tables."""

import re
from types import SimpleNamespace

import pytest

from staylake.catalog import jobs
from staylake.operators.joins import skew_aware_join
from staylake.plans.lake import Lake
from staylake.plans.silver.listings import silver_listings
from staylake.session import (
    MAX_BROADCAST_BYTES_KEY,
    WAREHOUSE_DIR_KEY,
    ensure_scratch_dir,
)
from staylake.sources.responses import failed_responses, read_weather_responses
from staylake.sources.tables import repartition_single_split
from tests.support import listing, night, write_rows, write_tables


@pytest.fixture
def plan_of(spark, datasets, capsys):
    """Return a helper that gets the physical plan of a DataFrame or a named job on sample data."""

    def explain(df_or_job) -> str:
        df = (
            jobs()[df_or_job](spark, datasets["sample"])
            if isinstance(df_or_job, str)
            else df_or_job
        )
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def get_plan_nodes_from_scan(df, source_table: str) -> list[str]:
    """Return the physical plan nodes on the path from a raw table's scan to the plan root."""

    def find_path_from_scan(node) -> list[str]:
        if node.nodeName().startswith("Scan parquet"):
            return ["Scan"] * (
                source_table in node.relation().location().rootPaths().mkString()
            )
        children = node.children()
        upstream_nodes = sum(
            (find_path_from_scan(children.apply(i)) for i in range(children.size())), []
        )
        return upstream_nodes and [*upstream_nodes, node.simpleString(100)]

    return find_path_from_scan(df._jdf.queryExecution().executedPlan().initialPlan())


def test_clean_listings_avoids_shuffle_and_pushes_down_bounding_box_filter(plan_of):
    plan = plan_of("clean_listings")
    assert count_nodes(plan, "Exchange") == 0
    assert "GreaterThanOrEqual(latitude,52.3)" in plan
    assert "description" not in plan


@pytest.mark.parametrize(
    "job, column",
    [
        ("host_trend", "amenities"),
        ("seasonal_demand", "review_text"),
        ("download_manifest", "payload"),
        ("surge_nights", "minimum_nights"),
    ],
)
def test_unused_columns_are_pruned(plan_of, job, column):
    assert column not in plan_of(job)


def test_duplicate_listings_are_dropped_before_shuffle(spark, datasets, plan_of):
    plan = plan_of(Lake(spark, datasets["sample"]).listings())
    assert count_nodes(plan, "Exchange") == 1
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)


def test_nightly_price_is_parsed_once(plan_of):
    assert plan_of("weekend_premium").count("regexp_replace(") == 1


@pytest.mark.parametrize("table", [Lake.places, Lake.weather])
def test_response_json_is_parsed_once(spark, datasets, plan_of, table):
    assert plan_of(table(Lake(spark, datasets["sample"]))).count("parseJson") == 1


def test_filtering_failed_responses_does_not_reparse_json(spark, datasets, plan_of):
    responses_df = read_weather_responses(
        Lake(spark, datasets["sample"]).raw("weather_responses")
    )
    assert plan_of(failed_responses(responses_df)).count("parseJson") == 1


def test_listing_place_pairs_are_never_shuffled(spark, datasets, plan_of):
    plan = plan_of("persona_tags")
    listings_plan = plan_of(Lake(spark, datasets["sample"]).latest_listings())
    assert count_nodes(plan, "BroadcastHashJoin") == 1
    assert count_nodes(plan, "Exchange") == count_nodes(listings_plan, "Exchange")


def test_published_table_read_uses_partition_pruning(spark, tmp_path, plan_of):
    root = write_tables(
        tmp_path, listings=[listing(1, "2024-07-06"), listing(1, "2024-08-03")]
    )
    silver_listings(spark, root, root)
    plan = plan_of(Lake(spark, root).listings().where("snapshot_date = '2024-08-03'"))
    assert count_nodes(plan, "Exchange") == 0
    assert re.search(r"PartitionFilters: .*snapshot_date#\d+ = 2024-08-03", plan)


@pytest.mark.parametrize(
    "width, join", [(10, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_threshold(spark, plan_of, width, join):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_KEY, "5000")
    lookup_df = session.range(10).selectExpr("id", f"repeat('x', {width}) AS text")
    assert f"{join} Inner" in plan_of(
        skew_aware_join(session.range(100), lookup_df, ["id"])
    )


def test_table_with_multiple_splits_is_not_repartitioned(spark):
    df = spark.range(0, 10, numPartitions=2)
    assert repartition_single_split(df, "id") is df


def test_cluster_with_local_warehouse_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_scratch_dir(
            SimpleNamespace(
                sparkContext=context, conf={WAREHOUSE_DIR_KEY: "file:/local"}
            )
        )


@pytest.mark.parametrize(
    "master, warehouse", [("local", "file:/local"), ("yarn", "hdfs:/shared")]
)
def test_scratch_dir_defaults_to_warehouse(master, warehouse):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    scratch_dir = ensure_scratch_dir(
        SimpleNamespace(sparkContext=context, conf={WAREHOUSE_DIR_KEY: warehouse})
    )
    assert [scratch_dir] == checkpoint_dirs == [f"{warehouse}/staylake-scratch"]


@pytest.mark.parametrize(
    "job",
    [
        "bookable_short_stays",
        "booking_lead_times",
        "calendar_price_spikes",
        "inferred_bookings",
        "stranded_nights",
        "surge_nights",
        "unavailable_spells",
        "weather_influence",
        "weekend_premium",
    ],
)
def test_multi_file_calendar_is_shuffled_once_after_partial_deduplication(
    spark, tmp_path, job
):
    for month in ("2024-07", "2024-08", "2024-09"):
        path = tmp_path / f"listing_calendar.parquet/{month}.parquet"
        write_rows(path, "listing_calendar", [night(1, f"{month}-20", f"{month}-01")])
    for table in ("listings", "weather_responses"):
        write_rows(tmp_path / f"{table}.parquet", table, [])

    nodes = get_plan_nodes_from_scan(
        jobs()[job](spark, str(tmp_path)), "listing_calendar"
    )
    [exchange_index] = (
        i for i, node in enumerate(nodes) if re.match("Exchange.*listing_id", node)
    )
    assert "partial_collect_set" in nodes[exchange_index - 1]


def test_change_feed_and_snapshot_dates_share_one_scan(plan_of):
    assert count_nodes(plan_of("snapshot_changes"), "Scan parquet") == 0
