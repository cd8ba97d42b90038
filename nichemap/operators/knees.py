"""Select radii for density-based clustering by knee detection on k-distance curves.

A point is a core point if and only if its ``min_samples``-th neighbour lies within the radius. The
sorted distances to that neighbour therefore rise slowly in dense regions and steeply where noise
begins. The knee is the point farthest below the curve's chord (Satopää et al. 2011).
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct

from nichemap.operators.joins import join_group_summary
from nichemap.operators.neighbours import nearest_neighbours
from nichemap.operators.ranking import RANKING_DECIMALS, number_rows
from nichemap.operators.separation import OUTLIER_SHARE
from nichemap.sources.scratch import materialize


def k_distance_knees(
    points: DataFrame,
    min_samples_grid: Sequence[int],
    outlier_share: float = OUTLIER_SHARE,
) -> DataFrame:
    """Return the knee radius ``eps``, ``n_cores`` and ``core_share`` for each ``min_samples``.

    All values share one exact neighbour search. Outliers would skew the chord, so it excludes the
    last ``outlier_share`` of the curve. Ties are broken by the smallest radius. A ``min_samples``
    greater than the number of points has no curve and produces no row.
    """
    if not min_samples_grid or min(min_samples_grid) < 2 or not 0 <= outlier_share < 1:
        raise ValueError(
            "Knees need core sizes of 2 or more, and an outlier share below 1."
        )
    n_rows = points.count()
    max_position = math.ceil((n_rows - 1) * (1 - outlier_share))
    neighbours_df = nearest_neighbours(points, max(min_samples_grid))
    kth_neighbours_df = neighbours_df.filter(col("rank").isin(*min_samples_grid))
    distances_df = materialize(
        kth_neighbours_df.selectExpr("rank AS min_samples", "distance", "business_id")
    )

    # Each curve has n_rows rows, so one global sort gives every curve's positions modulo n_rows.
    numbered_df = number_rows(distances_df, distances_df.columns, "position")
    position = col("position") % n_rows
    distance = col("distance")
    curves_df = numbered_df.filter(position <= max_position)
    endpoints_df = curves_df.groupBy("min_samples").agg(
        F.min(distance).alias("low"), F.max(distance).alias("high")
    )
    chord = col("low") + (col("high") - col("low")) * position / max(max_position, 1)
    knee_score = struct(F.round(chord - distance, RANKING_DECIMALS), -distance)
    grouped_curves = join_group_summary(
        curves_df, endpoints_df, ["min_samples"]
    ).groupBy("min_samples")
    radii_df = grouped_curves.agg(max_by(distance, knee_score).alias("eps"))

    n_cores = count_if(distance <= col("eps"))
    return (
        join_group_summary(distances_df, radii_df, ["min_samples"])
        .groupBy("min_samples", "eps")
        .agg(n_cores.alias("n_cores"), (n_cores / count("*")).alias("core_share"))
    )
