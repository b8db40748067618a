"""Nearest-neighbour estimation of mutual information between continuous features and a label.

Implements the estimator from Ross, "Mutual information between discrete and continuous data sets"
(2014). For each point, it needs the distance to the k-th nearest neighbour of the same class and
the number of closer points of any class. In one dimension, both can be computed by sorting. Values
are sorted within range buckets, so no task holds an entire feature or class and no all-pairs
distance computation is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    array_size,
    col,
    concat,
    count,
    greatest,
    inline,
    isnotnull,
    lag,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from accrete.functions.numeric import digamma, is_finite
from accrete.operators.ordering import make_range_bucketizer, with_exclusive_prefix_sum
from accrete.sources.folders import materialize

# Tie-breakers that order a sweep-line event relative to points with exactly the same value.
_BEFORE, _AT, _AFTER = -1, 0, 1


def neighbour_mutual_information(
    samples: DataFrame, vector_col: str, label: str, n_neighbours: int = 3
) -> DataFrame:
    """Return ``n_points`` and ``mutual_information`` in nats per ``feature_index`` of a vector.

    Null labels, non-finite elements and classes with a single point are excluded.
    """
    values = (
        samples.where(isnotnull(label))
        .select(
            col(label).alias("label"),
            posexplode(vector_col).alias("feature_index", "x"),
        )
        .withColumn("x", col("x").cast("double"))
        .where(is_finite(col("x")))
    )
    bucketize = make_range_bucketizer(values, "x", samples.count())
    points = values.groupBy("feature_index", "label", "x").agg(
        count("*").alias("copies")
    )
    points = _with_radius(points, bucketize(col("x")), n_neighbours)

    events = with_exclusive_prefix_sum(
        _sweep_line_events(points),
        "passed",
        weight=when(col("side") == 0, col("copies")).otherwise(0),
        order=["at", "tie"],
        bucket=bucketize(col("at")),
        by=["feature_index"],
    )
    frequency = col("copies")
    class_size = col("size")
    mean = F.sum(col("terms") - class_size * digamma(class_size)) / F.sum(class_size)
    return (
        events.where(col("side") != 0)
        .groupBy("feature_index", "label", "x", "copies", "k")
        .agg(F.sum(col("side") * col("passed")).alias("closer"))
        .groupBy("feature_index", "label")
        .agg(
            F.sum(frequency).alias("size"),
            F.sum(frequency * (digamma(col("k")) - digamma(col("closer")))).alias(
                "terms"
            ),
        )
        .groupBy("feature_index")
        .agg(
            F.sum(class_size).alias("n_points"),
            greatest(lit(0.0), digamma(F.sum(class_size)) + mean).alias(
                "mutual_information"
            ),
        )
    )


def _with_radius(points: DataFrame, bucket: Column, n_neighbours: int) -> DataFrame:
    """Add ``radius``, each point's distance to its ``k``-th nearest neighbour of the same class.

    Interior points find their neighbours within their own bucket. Points near a bucket boundary
    search the halo (boundary region) of every bucket, which has a fixed size per bucket.
    """
    by_class = Window.partitionBy("feature_index", "label").orderBy("x")
    by_bucket = Window.partitionBy("feature_index", "label", "bucket").orderBy("x")

    def is_near_boundary(n_rows: int) -> Column:
        below, above = (
            lag("x", offset).over(by_bucket) for offset in (n_rows, -n_rows)
        )
        return below.isNull() | above.isNull()

    binned = materialize(
        points.withColumn("bucket", bucket).select(
            *points.columns,
            _nearest_distances(by_bucket, n_neighbours),
            is_near_boundary(n_neighbours).alias("at_edge"),
            is_near_boundary(2 * n_neighbours).alias("in_rim"),
        )
    )
    halo = binned.where("in_rim").withColumn(
        "nearest", _nearest_distances(by_class, n_neighbours)
    )
    k = array_size("nearest")
    return (
        binned.where(~col("at_edge"))
        .union(halo.where(col("at_edge") & (k > 0)))
        .select(*points.columns, k.alias("k"), array_max("nearest").alias("radius"))
    )


def _nearest_distances(window: WindowSpec, n_neighbours: int) -> Column:
    """Return a point's k smallest distances, counting duplicates of it and of adjacent values."""
    x, k = col("x"), lit(n_neighbours)
    repeats = least("copies", k).cast("int")
    distances = [array_repeat(lit(0.0), least(col("copies") - 1, k).cast("int"))]
    for offset in (*range(-n_neighbours, 0), *range(1, n_neighbours + 1)):
        other_x = lag(x, offset).over(window)
        distances.append(
            array_repeat(F.abs(other_x - x), lag(repeats, offset, 0).over(window))
        )
    return F.slice(sort_array(concat(*distances)), 1, k).alias("nearest")


def _sweep_line_events(points: DataFrame) -> DataFrame:
    """Emit three sweep-line events per point: the point (``side`` 0) and both radius boundaries."""

    def make_event(side: int, position: Column, tie_breaker: Column) -> Column:
        return struct(
            lit(side).alias("side"), position.alias("at"), tie_breaker.alias("tie")
        )

    def make_boundary(side: int) -> Column:
        x, radius = side * col("x"), col("radius")
        bound = _radius_upper_bound(x, radius)
        is_inside = (radius == 0) | (bound - x < radius)
        return make_event(
            side, side * bound, side * when(is_inside, _AFTER).otherwise(_BEFORE)
        )

    events = array(
        make_boundary(-1), make_event(0, col("x"), lit(_AT)), make_boundary(1)
    )
    return points.select("feature_index", "label", "x", "copies", "k", inline(events))


def _radius_upper_bound(x: Column, radius: Column) -> Column:
    """Return the bound above ``x`` at which ``y - x < radius`` stops holding in double precision.

    A naive ``x + radius`` would count the neighbour that defines the radius whenever the sum rounds
    up. To avoid this, recover the rounding error (Knuth's two-sum) and subtract half the
    floating-point spacing below ``radius``, since differences in that range round up to ``radius``.
    """
    total = x + radius
    rounded_radius = total - x
    error = (x - (total - rounded_radius)) + (radius - rounded_radius)
    half_ulp = (radius - radius * (1 - 2.0**-53)) / 2
    return total + (error - half_ulp)
