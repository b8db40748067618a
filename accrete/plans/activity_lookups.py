"""Point lookups of users in the stored activity tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    dayofmonth,
    expr,
    isnotnull,
    sort_array,
    when,
    zeroifnull,
)

from accrete.functions.periods import month_start
from accrete.plans.activity_tables import (
    LONG_ARRAY_METRICS,
    USER_DEVICES_CUMULATED,
    USERS_CUMULATED,
    list_partition_dates,
    array_sum,
)
from accrete.sources.by_key import look_up
from accrete.sources.folders import materialize
from accrete.sources.literals import literal_rows

_LOOKUP_KEY = ["user_id", "snapshot_date"]


def look_up_users(requests: DataFrame, warehouse: str) -> DataFrame:
    """Return the stored activity of each distinct ``user_id`` as of its ``snapshot_date``.

    ``status`` is ``not_loaded`` if any table is missing that date, ``unknown`` if the user had no
    hits by then, and ``found`` otherwise. Only ``found`` rows populate ``dates_active``, the sorted
    ``browsers``, and ``month_hits`` (month-to-date hits, including the snapshot date).

    Accepts any number of requests and drops those with a null key. Each request is served from the
    snapshots for its own date. Small lookups read only the row groups that may contain their users.
    """
    spark = requests.sparkSession
    day = col("snapshot_date")
    table_defs = (USERS_CUMULATED, USER_DEVICES_CUMULATED, LONG_ARRAY_METRICS)
    users, devices, metrics = tables = [
        table_def.spec.open(spark, warehouse) for table_def in table_defs
    ]
    loaded_dates = [
        partition_date
        for partition_date in list_partition_dates(users)
        if all(
            table_def.is_loaded(table, partition_date)
            for table_def, table in zip(table_defs, tables)
        )
    ]
    lookup_keys = materialize(
        requests.select(col("user_id").cast("string"), day).dropna().distinct()
    )
    loaded_keys = lookup_keys.where(day.isin(loaded_dates))

    browsers = sort_array(collect_list("browser_type")).alias("browsers")
    month_keys = loaded_keys.select(
        col("user_id").try_cast(metrics.spec.schema["user_id"].dataType),
        month_start(day).alias("month_start"),
    )
    arrays = look_up(metrics, LONG_ARRAY_METRICS.claimed(month_keys))
    joined = (
        lookup_keys.join(look_up(users, loaded_keys), _LOOKUP_KEY, "left")
        .join(
            look_up(devices, loaded_keys).groupBy(_LOOKUP_KEY).agg(browsers),
            _LOOKUP_KEY,
            "left",
        )
        .withColumn("month_start", month_start(day))
        .join(
            arrays.withColumn("user_id", expr("string(user_id)")),
            month_keys.columns,
            "left",
        )
    )
    is_found = isnotnull("dates_active")
    status = (
        when(is_found, "found")
        .when(day.isin(loaded_dates), "unknown")
        .otherwise("not_loaded")
    )
    month_hits = zeroifnull(array_sum(F.slice("metric_array", 1, dayofmonth(day))))
    return joined.select(
        *_LOOKUP_KEY,
        status.alias("status"),
        "dates_active",
        when(is_found, coalesce("browsers", array())).alias("browsers"),
        when(is_found, month_hits).alias("month_hits"),
    )


def look_up_user(
    spark: SparkSession, warehouse: str, user_id: str, day: date | None = None
) -> DataFrame:
    """Return a user's active dates, browsers and month-to-date hits on a day (default: latest)."""
    day = day or USERS_CUMULATED.loaded_through(
        USERS_CUMULATED.spec.open(spark, warehouse)
    )
    request = literal_rows(
        spark, [(user_id, day)], "user_id string, snapshot_date date"
    )
    return look_up_users(request, warehouse)
