"""Cluster tabs by their seasonal sales profile."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalign.functions.amounts import total
from fiscalign.functions.literals import nested_literal
from fiscalign.sources.scratch import materialize

MONTHS = range(1, 13)
CANDIDATES_PER_CENTRE = 16
# Squared distances from a centre up to this value are treated as floating-point error.
SQUARED_DISTANCE_TOLERANCE = 1e-20


def build_seasonal_profiles(
    sales: DataFrame, first_year: int, last_year: int, min_days: int = 300
) -> DataFrame:
    """Compute each calendar month's share of a tab's cs sales as ``profile``.

    Only tabs with at least ``min_days`` days of data and positive sales in all twelve months are included.
    """
    day_bit = F.expr("shiftleft(1L, day(date))")
    monthly_sales = (
        sales.dropna(subset=["tab", "cs_amount_all"])
        .where(F.col("date").between(date(first_year, 1, 1), date(last_year, 12, 31)))
        .groupBy("tab", F.year("date"), F.month("date").alias("month"))
        .agg(
            total("cs_amount_all").alias("amount"),
            F.bit_count(F.bit_or(day_bit)).alias("n_days"),
        )
    )
    sums = F.array(
        *(total(F.when(F.col("month") == month, F.col("amount"))) for month in MONTHS)
    )
    return (
        monthly_sales.groupBy("tab")
        .agg(
            sums.alias("sums"),
            total("amount").cast("double").alias("overall"),
            F.sum("n_days").alias("n_days"),
        )
        .where(
            (F.col("n_days") >= min_days) & F.forall("sums", lambda amount: amount > 0)
        )
        .select(
            "tab",
            F.array_position("sums", F.array_max("sums"))
            .cast("int")
            .alias("peak_month"),
            F.transform(
                "sums", lambda amount: amount.cast("double") / F.col("overall")
            ).alias("profile"),
        )
    )


def cluster_profiles(
    profiles: DataFrame,
    n_clusters: int = 6,
    tolerance: float = 0.001,
    max_passes: int = 1000,
) -> DataFrame:
    """Run k-means and return each tab's ``cluster_id`` and its ``distance`` from the cluster centre.

    Each iteration assigns profiles to their nearest centre and recomputes the centres. Missing centres, initially or
    after a cluster becomes empty, are sampled from all profiles. The algorithm converges once the fraction of profiles
    that would change cluster is at most ``tolerance``. Raises ``RuntimeError`` if it has not converged after
    ``max_passes`` iterations.
    """
    profiles = materialize(profiles)
    mean = F.array(*(F.avg(F.element_at("profile", month)) for month in MONTHS))
    centres = [profiles.agg(mean).first()[0]]
    prev_cluster = None
    for _ in range(max_passes):
        seeded_centres = _add_centres(profiles, centres, n_clusters)
        nearest = _nearest_centre(seeded_centres)["n"]
        has_moved = F.lit(True) if prev_cluster is None else nearest != prev_cluster
        stats = sorted(
            profiles.groupBy(nearest.alias("n"))
            .agg(mean, F.count("*"), F.count_if(has_moved))
            .collect()
        )
        n_profiles, n_moved = (sum(row[column] for row in stats) for column in (2, 3))
        if (
            prev_cluster is not None
            and n_moved <= tolerance * n_profiles
            and seeded_centres == centres
        ):
            distance = F.sqrt(
                _squared_distance(_centres_literal(centres)[F.col("cluster_id")])
            )
            assigned = profiles.withColumn("cluster_id", prev_cluster)
            return assigned.select(
                "tab", "peak_month", "cluster_id", distance.alias("distance")
            )
        nonempty_ids = nested_literal([row.n for row in stats], "array<int>")
        centres = [row[1] for row in stats]
        prev_cluster = (F.array_position(nonempty_ids, nearest) - 1).cast("int")
    raise RuntimeError(f"the clusters did not settle in {max_passes} passes")


def _add_centres(
    profiles: DataFrame, centres: list[list[float]], n_clusters: int
) -> list[list[float]]:
    """Add centres with greedy k-means++: sample candidates weighted by squared distance and pick the lowest cost."""
    while len(centres) < n_clusters:
        distances = profiles.withColumn("gap", _nearest_centre(centres)["squares"])
        # Taking the smallest exponential variates divided by weight gives a partition-independent weighted sample.
        key = -F.log(
            (F.pmod(F.xxhash64("tab", F.lit(len(centres))), 2**52) + 1) / 2**52
        ) / F.col("gap")
        eligible = distances.where(F.col("gap") > SQUARED_DISTANCE_TOLERANCE)
        candidates = [
            row.profile
            for row in eligible.orderBy(key, "tab")
            .select("profile")
            .take(CANDIDATES_PER_CENTRE)
        ]
        if not candidates:
            break
        sq_distances = F.posexplode(
            F.transform(_centres_literal(candidates), _squared_distance)
        )
        costs = (
            distances.select("gap", sq_distances)
            .groupBy("pos")
            .agg(F.sum(F.least("gap", "col")).cast("float"))
        )
        centres = [
            *centres,
            candidates[min((cost, index) for index, cost in costs.collect())[1]],
        ]
    return centres


def _nearest_centre(centres: list[list[float]]) -> Column:
    """Return a struct with the index ``n`` of a profile's nearest centre and the squared distance ``squares``."""

    def distance_with_index(centre: Column, index: Column) -> Column:
        return F.struct(_squared_distance(centre).alias("squares"), index.alias("n"))

    return F.array_min(F.transform(_centres_literal(centres), distance_with_index))


def _centres_literal(centres: list[list[float]]) -> Column:
    return nested_literal(centres, "array<array<double>>")


def _squared_distance(centre: Column) -> Column:
    diffs = F.zip_with("profile", centre, lambda share, mean: share - mean)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
