"""Nightly price analysis: weekend premiums, surges, outliers and monthly quantiles."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylake.functions.dates import month_start
from staylake.functions.text import first_matching_label
from staylake.plans.lake import Lake
from staylake.plans.silver.calendar import with_nightly_price
from staylake.plans.silver.storage import read_source

# Friday and Saturday, counting from Monday as 0.
WEEKEND_NIGHTS = (4, 5)

# A surge needs at least SURGE_SHARE of listings priced above RAISE_FACTOR times their median.
RAISE_FACTOR = 1.25
SURGE_SHARE = 0.25

SPIKE_FACTOR = 4
SPIKE_WINDOW_DAYS = 7
MIN_NEIGHBOURS = 5

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_RANK_ERROR = 0.001


def compare_weekend_prices(calendar: DataFrame) -> DataFrame:
    """Compute median weekend and weekday prices and count day-to-day price changes per listing."""
    date_window = Window.partitionBy("listing_id").orderBy("stay_date")
    price = F.col("price")
    is_weekend = F.weekday("stay_date").isin(*WEEKEND_NIGHTS)
    is_consecutive = F.datediff("stay_date", F.lag("stay_date").over(date_window)) == 1
    return (
        calendar.where(price.isNotNull())
        .withColumn(
            "is_change", is_consecutive & (price != F.lag(price).over(date_window))
        )
        .groupBy("listing_id")
        .agg(
            F.count_if(is_weekend).cast("int").alias("weekend_nights"),
            F.count_if(~is_weekend).cast("int").alias("weekday_nights"),
            F.median(F.when(is_weekend, price)).alias("weekend_price"),
            F.median(F.when(~is_weekend, price)).alias("weekday_price"),
            F.count_if("is_change").cast("int").alias("price_changes"),
        )
        .dropna(subset=["weekend_price", "weekday_price"])
        .select(
            "listing_id",
            "weekend_nights",
            "weekday_nights",
            "weekend_price",
            "weekday_price",
            (F.col("weekend_price") / F.col("weekday_price")).alias("premium"),
            "price_changes",
        )
    )


def weekend_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listing's weekend premium and how often its price changes."""
    return compare_weekend_prices(Lake(spark, data_dir).nights("price"))


def find_surges(calendar: DataFrame) -> DataFrame:
    """Flag surge nights by counting listings priced well above their own day-of-week median."""
    price = F.col("price")
    median_price = F.col("usual_price")
    weekday_window = Window.partitionBy("listing_id", F.weekday("stay_date"))
    return (
        calendar.where(price.isNotNull())
        .withColumn("usual_price", F.median(price).over(weekday_window))
        .groupBy("stay_date")
        .agg(
            F.count("*").alias("priced_listings"),
            F.count_if(price > RAISE_FACTOR * median_price).alias("raised_listings"),
            F.avg(price / median_price).alias("avg_uplift"),
        )
        .withColumn(
            "is_surge",
            F.col("raised_listings") >= SURGE_SHARE * F.col("priced_listings"),
        )
    )


def surge_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect nights with citywide price surges, such as during fairs and holidays."""
    return find_surges(Lake(spark, data_dir).nights("price"))


def find_spikes(calendar: DataFrame) -> DataFrame:
    """Return nights whose price is an outlier against the rolling median of surrounding nights."""
    price = F.col("price")
    median_price = F.col("usual_price")
    date_window = Window.partitionBy("listing_id").orderBy("day")
    full_window = date_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    neighbour_prices = F.concat(
        F.collect_list(price).over(date_window.rangeBetween(-SPIKE_WINDOW_DAYS, -1)),
        F.collect_list(price).over(date_window.rangeBetween(1, SPIKE_WINDOW_DAYS)),
    )
    direction = first_matching_label(
        {
            "spike": price > median_price * SPIKE_FACTOR,
            "dip": price < median_price / SPIKE_FACTOR,
        }
    )
    # Most listings never vary enough to have a spike, so drop them before the rolling median.
    has_wide_range = F.max(price).over(full_window) > SPIKE_FACTOR * F.min(price).over(
        full_window
    )
    return (
        calendar.where(price.isNotNull())
        .withColumn("day", F.unix_date("stay_date"))
        .withColumn("varies_enough", has_wide_range)
        .where("varies_enough")
        .withColumn("around", F.sort_array(neighbour_prices))
        .select(
            "listing_id",
            "stay_date",
            price,
            F.size("around").alias("neighbours"),
            _median_of_sorted(F.col("around")).alias("usual_price"),
        )
        .withColumns({"price_ratio": price / median_price, "direction": direction})
        .where((F.col("neighbours") >= MIN_NEIGHBOURS) & F.isnotnull("direction"))
    )


def _median_of_sorted(sorted_values: Column) -> Column:
    size = F.size(sorted_values)
    lower, upper = (
        F.get(sorted_values, F.shiftright(index, 1)) for index in (size - 1, size)
    )
    return (lower + upper) / 2


def calendar_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single nights priced far above or below the same listing's surrounding nights."""
    return find_spikes(Lake(spark, data_dir).nights("price"))


def estimate_price_quantiles(raw_calendar: DataFrame) -> DataFrame:
    """Estimate monthly quantiles of all raw prices using a fixed-size mergeable sketch."""
    sketch = F.percentile_approx(
        "price", list(QUANTILES.values()), round(1 / QUANTILE_RANK_ERROR)
    )
    return (
        with_nightly_price(raw_calendar)
        .groupBy(month_start("stay_date").alias("stay_month"))
        .agg(
            F.count("price").alias("prices"),
            *(sketch[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
        .where(F.col("prices") > 0)
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly distribution of nightly asking prices across all source files."""
    return estimate_price_quantiles(read_source(spark, data_dir, "calendar"))
