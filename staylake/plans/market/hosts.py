"""Host metrics: portfolio changes, market concentration and reliability.

Listings can be heavily skewed by host, so every window partitioned by host runs after an
aggregation that reduces each host to a few rows per snapshot.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.functions.numbers import fraction_sort_key, true_fraction
from staylake.functions.text import first_matching_label
from staylake.operators.checkpoints import materialize
from staylake.operators.components import with_component
from staylake.operators.joins import skew_aware_join
from staylake.operators.ranking import with_rank
from staylake.plans.lake import Lake
from staylake.plans.silver.cleaning import is_entire_property
from staylake.plans.silver.snapshots import with_adjacent_snapshots


def track_portfolio_changes(listings: DataFrame) -> DataFrame:
    """Summarize each host's portfolio per snapshot, with changes since the host last appeared."""
    group_keys = ["host_id", "snapshot_date"]
    host_listing_window = Window.partitionBy("host_id", "listing_id").orderBy(
        "snapshot_date"
    )
    portfolios = (
        listings.where(F.isnotnull("host_id"))
        .withColumn("held_before", F.lag("snapshot_date").over(host_listing_window))
        .groupBy(*group_keys, "held_before")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(is_entire_property()).alias("entire_listings"),
            F.sum("price").alias("price_sum"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("listings").alias("listings"),
            F.sum("entire_listings").alias("entire_listings"),
            (F.sum("price_sum") / F.sum("listings")).alias("avg_price"),
            F.max("held_before").alias("last_held"),
            F.max_by("listings", "held_before").alias("held_then"),
        )
    )
    host_window = Window.partitionBy("host_id").orderBy("snapshot_date")
    previous_date = F.lag("snapshot_date").over(host_window)
    previous_listings = F.lag("listings").over(host_window)
    retained_count = F.when(
        F.col("last_held") == previous_date, F.col("held_then")
    ).when(previous_date.isNotNull(), 0)
    return portfolios.select(
        *group_keys,
        "listings",
        "entire_listings",
        "avg_price",
        previous_date.alias("previous_date"),
        (F.col("listings") - retained_count).alias("gained"),
        (previous_listings - retained_count).alias("lost"),
        (F.col("listings") - previous_listings).alias("listings_change"),
    )


def host_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each host's portfolio over time: size, prices, and listings gained and lost."""
    return track_portfolio_changes(Lake(spark, data_dir).listings())


def compute_host_concentration(listings: DataFrame) -> DataFrame:
    """Compute the top host and the Herfindahl index of host shares per snapshot and district."""
    host_listings = F.col("count")
    district_total = F.sum("count")
    host_total = F.sum(host_listings).over(
        Window.partitionBy("snapshot_date", "host_id")
    )
    return (
        listings.where(F.isnotnull("host_id"))
        .groupBy("snapshot_date", "district", "host_id")
        .count()
        .withColumn(
            "held_among_several", F.when(host_total > 1, host_listings).otherwise(0)
        )
        .groupBy("snapshot_date", "district")
        .agg(
            district_total.alias("listings"),
            F.count("*").alias("hosts"),
            (F.sum("held_among_several") / district_total).alias("multi_listing_share"),
            F.min_by("host_id", F.struct(-host_listings, "host_id")).alias(
                "top_host_id"
            ),
            (F.max(host_listings) / district_total).alias("top_host_share"),
            (F.sum(host_listings**2) / district_total**2).alias("concentration"),
        )
    )


def host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of each district's supply that belongs to multi-listing hosts."""
    return compute_host_concentration(Lake(spark, data_dir).listings())


def count_status_transitions(listings: DataFrame) -> DataFrame:
    """Count host transitions between "superhost", "regular", "unknown" and "absent" per snapshot.

    Conflicting superhost flags across a host's rows are resolved by majority vote.
    """
    superhost_share = true_fraction(F.col("is_superhost"))
    status = first_matching_label(
        {"unknown": superhost_share.isNull(), "superhost": superhost_share > 0.5},
        "regular",
    )
    host_window = Window.partitionBy("host_id").orderBy("snapshot_date")
    status_counts = materialize(
        listings.groupBy("host_id", "snapshot_date")
        .agg(status.alias("status"))
        .withColumns(
            {
                "seen_before": F.lag("snapshot_date").over(host_window),
                "status_before": F.lag("status").over(host_window),
                "seen_next": F.lead("snapshot_date").over(host_window),
            }
        )
        .groupBy("snapshot_date", "status", "seen_before", "status_before", "seen_next")
        .agg(F.count("host_id").alias("hosts"))
    )

    def build_transition(
        date_col: str, from_status: Column, to_status: Column
    ) -> Column:
        return F.struct(
            F.col(date_col).alias("snapshot_date"),
            from_status.alias("from_status"),
            to_status.alias("to_status"),
        )

    absent = F.lit("absent")
    previous_snapshot = F.col("previous_snapshot")
    from_status = F.when(
        F.col("seen_before") == previous_snapshot, F.col("status_before")
    ).otherwise(absent)
    incoming_transition = F.when(
        previous_snapshot.isNotNull(),
        build_transition("snapshot_date", from_status, F.col("status")),
    )
    exit_transition = F.when(
        ~F.col("seen_next").eqNullSafe(F.col("next_snapshot")),
        build_transition("next_snapshot", F.col("status"), absent),
    )
    return (
        with_adjacent_snapshots(status_counts.where(F.col("hosts") > 0), status_counts)
        .select(
            F.inline(F.array_compact(F.array(incoming_transition, exit_transition))),
            "hosts",
        )
        .groupBy("snapshot_date", "from_status", "to_status")
        .agg(F.sum("hosts").alias("hosts"))
    )


def superhost_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hosts who gain, keep or lose superhost status, enter or leave between snapshots."""
    return count_status_transitions(Lake(spark, data_dir).listings())


def rank_hosts(listings: DataFrame) -> DataFrame:
    """Rank hosts by the mean of response rate, acceptance rate and superhost percentage.

    Rows with a null in any of the three are excluded. Ties are broken by observation count.
    """
    superhost_percent = F.col("is_superhost").cast("int") * 100
    total_score = F.sum(
        F.col("response_rate") + F.col("acceptance_rate") + superhost_percent
    )
    host_metrics = (
        listings.dropna(
            subset=["host_id", "response_rate", "acceptance_rate", "is_superhost"]
        )
        .groupBy("host_id")
        .agg(
            F.count("*").alias("observations"),
            F.count_distinct("listing_id").alias("listings"),
            F.avg("response_rate").alias("avg_response_rate"),
            F.avg("acceptance_rate").alias("avg_acceptance_rate"),
            F.avg(superhost_percent).alias("superhost_percent"),
            (total_score / (3 * F.count("*"))).alias("reliability"),
            fraction_sort_key(total_score, F.count("*")).alias("exact_reliability"),
        )
    )
    sort_cols = ["reliability", "exact_reliability", "observations"]
    return with_rank(host_metrics, sort_cols, "reliability_rank").drop(
        "exact_reliability"
    )


def host_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hosts by how reliably they respond, accept requests and hold superhost status."""
    return rank_hosts(Lake(spark, data_dir).listings())


def find_host_networks(listings: DataFrame) -> DataFrame:
    """Assign each host to a network: a connected component of hosts that share raw listings.

    Edges connect each host of a listing to its minimum host id, rather than to every other host.
    """
    listing_hosts = materialize(listings.select("id", "host_id").dropna().distinct())
    min_hosts = listing_hosts.groupBy("id").agg(
        F.min("host_id").alias("least_host"), F.count("*").alias("holders")
    )
    shared_listings = min_hosts.where(F.col("holders") > 1).drop("holders")
    listing_hosts = skew_aware_join(listing_hosts, shared_listings, ["id"], "left")

    edges = listing_hosts.select("host_id", "least_host").toDF("one", "other")
    is_min_host = F.coalesce("least_host", "host_id") == F.col("host_id")
    hosts = listing_hosts.groupBy("host_id").agg(
        F.count_if(is_min_host).alias("listings")
    )
    host_components = with_component(hosts, "host_id", edges)
    networks = host_components.groupBy("component").agg(
        F.min("host_id").alias("network_id"),
        F.count("*").alias("network_hosts"),
        F.sum("listings").alias("network_listings"),
    )
    return skew_aware_join(host_components, networks, ["component"]).drop(
        "component", "listings"
    )


def host_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group host accounts linked by listing transfers to identify larger operators."""
    return find_host_networks(Lake(spark, data_dir).raw("listings"))
