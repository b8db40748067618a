"""Engagement metrics from user date lists: activity bitmaps, active user counts and streaks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    lit,
    sequence,
)

from accrete.functions.bitmaps import (
    active_within,
    bit_string,
    calendar_bitmap,
    recency_bitmap,
)
from accrete.functions.entropy import binary_information_gain
from accrete.functions.numeric import rounded
from accrete.jobs import job
from accrete.operators.ordering import top_rows
from accrete.plans.activity_inputs import get_or_seed_table, get_traffic_source
from accrete.plans.activity_tables import (
    ONE_DAY,
    USERS_CUMULATED,
    USER_DEVICES_CUMULATED,
    DateListTable,
)
from accrete.plans.traffic import FIRST_DAY, LAST_DAY
from accrete.sources.literals import period_spine

DAYS_IN_MONTH = 31
ACTIVE_USER_WINDOWS = {
    "daily_users": 1,
    "weekly_users": 7,
    "monthly_users": DAYS_IN_MONTH,
    "known_users": None,
}


@job
def user_activity_bitmap(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    day: date = LAST_DAY,
) -> DataFrame:
    """Build a 31-day activity bitmap and activity flags for each known user.

    The latest day is the most significant bit. ``prior_bits`` covers only the 30 completed days,
    for reports run before ``day`` ends.
    """
    users = _get_snapshot(USERS_CUMULATED, spark, data_dir, warehouse, day)
    dates = col("dates_active")
    bits = col("activity_bits")
    return users.withColumn("activity_bits", recency_bitmap(dates, lit(day))).select(
        "user_id",
        bits,
        bit_string(bits).alias("bit_user_active"),
        recency_bitmap(dates, lit(day - ONE_DAY), DAYS_IN_MONTH - 1).alias(
            "prior_bits"
        ),
        active_within(bits, DAYS_IN_MONTH).alias("dim_is_monthly_active"),
        active_within(bits, 1).alias("active_on_last_day"),
    )


@job
def user_devices_datelist_int(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    day: date = LAST_DAY,
) -> DataFrame:
    """Build an activity bitmap per user and browser for the month containing ``day``.

    The first day of the month is the least significant bit.
    """
    user_browsers = _get_snapshot(
        USER_DEVICES_CUMULATED, spark, data_dir, warehouse, day
    )
    bits = calendar_bitmap(col("active_days"), lit(day.replace(day=1)))
    bitmaps = user_browsers.select(
        "user_id", "browser_type", bits.alias("datelist_int")
    )
    return bitmaps.withColumn("datelist_bits", bit_string(col("datelist_int")))


@job
def user_devices_datelist_map(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    day: date = LAST_DAY,
) -> DataFrame:
    """Return one row per user with a map from browser type to active dates."""
    user_browsers = _get_snapshot(
        USER_DEVICES_CUMULATED, spark, data_dir, warehouse, day
    )
    users = USER_DEVICES_CUMULATED.lists.as_map(
        user_browsers, "browser_type", "device_activity_datelist"
    )
    return users.withColumn("snapshot_date", lit(day))


@job
def rolling_active_users(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Compute exact daily, weekly, monthly and all-time user counts for each day in a range."""
    users = _get_snapshot(USERS_CUMULATED, spark, data_dir, warehouse, last)
    return USERS_CUMULATED.lists.rolling_counts(users, first, last, ACTIVE_USER_WINDOWS)


@job
def user_growth_accounting(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Count new, retained, resurrected and churned users per day from the stored date lists.

    Retained users were active on both the current and previous day. Churned users were active on
    the previous day but not the current one.
    """
    users = _read_user_date_lists(spark, data_dir, warehouse, last)
    counts = USERS_CUMULATED.lists.growth(users, first, last)
    counts = counts.withColumn("active", expr("new + retained + resurrected"))
    return counts.withColumnsRenamed(
        {state: f"{state}_users" for state in counts.columns[1:]}
    )


@job
def user_retention_cohorts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    day: date = LAST_DAY,
) -> DataFrame:
    """Compute daily retention through ``day``, with cohorts defined by first active date."""
    return USERS_CUMULATED.lists.cohorts(
        _read_user_date_lists(spark, data_dir, warehouse, day)
    ).select(
        "cohort_date",
        "active_date",
        datediff("active_date", "cohort_date").alias("days_since_first"),
        "cohort_size",
        "n_active",
        (col("n_active") / col("cohort_size")).alias("retention"),
    )


@job
def user_activity_runs(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
) -> DataFrame:
    """Find each user's active and inactive streaks from their first active day within a range."""
    users = _get_snapshot(
        USERS_CUMULATED, spark, data_dir, warehouse, last, needed_from=first
    )
    return USERS_CUMULATED.lists.runs(users, first, last)


@job
def activity_day_information_gain(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    day: date = LAST_DAY,
) -> DataFrame:
    """Rank the previous 30 days by information gain for predicting activity on ``day``."""
    lookback_days = DAYS_IN_MONTH - 1
    start_date = lit(day - ONE_DAY * lookback_days)
    users = _get_snapshot(USERS_CUMULATED, spark, data_dir, warehouse, day)
    counts = (
        users.select(calendar_bitmap(col("dates_active"), start_date).alias("bits"))
        .withColumn("offset", explode(sequence(lit(0), lit(lookback_days - 1))))
        .groupBy("offset", bit_get("bits", "offset").alias("was_active"))
        .agg(
            count("*").alias("n"),
            F.sum(bit_get("bits", lit(lookback_days))).alias("both"),
        )
    )
    offset_spine = period_spine(spark, 0, lookback_days - 1, "offset")
    gains = (
        counts.unionByName(offset_spine, allowMissingColumns=True)
        .fillna(0)
        .groupBy(date_add(start_date, "offset").alias("feature_date"))
        .agg(
            F.sum(col("was_active") * col("n")).alias("n_active"),
            F.sum(col("was_active") * col("both")).alias("n_both"),
            rounded(binary_information_gain(col("n"), col("both"))).alias("gain"),
        )
    )
    return top_rows(gains, [desc("gain"), "feature_date"], lookback_days)


def _read_user_date_lists(
    spark: SparkSession, data_dir: str, warehouse: str | None, day: date
) -> DataFrame:
    """Read user date lists through ``day``.

    Uses the latest snapshot because it includes the most late-arriving events.
    """
    table = get_or_seed_table(USERS_CUMULATED, spark, data_dir, warehouse, day)
    latest = table.read([USERS_CUMULATED.loaded_through(table)])
    return USERS_CUMULATED.lists.as_they_stood(latest, [day])


def _get_snapshot(
    table: DateListTable,
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None,
    day: date,
    needed_from: date | None = None,
) -> DataFrame:
    if (stored := table.spec.find(spark, warehouse, day)) is not None:
        return stored
    return table.snapshot(
        get_traffic_source(spark, data_dir, warehouse)(needed_from, day), day
    )
