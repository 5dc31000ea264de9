"""Bucket dates into calendar segments so that sales can be pre-aggregated map-side.

A *boundary* (``cut``) is the first day of a date range or the day after its end. A *segment* (``stretch``) runs from
one boundary to the day before the next. Each key needs only two hashes, and companies share calendars, so the
boundaries can still be broadcast when the periods themselves are far too large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalign.operators.joins import fits_in_memory
from fiscalign.sources.scratch import materialize

# Sizes in Spark's row format.
KEY_BYTES = 24
CALENDAR_BYTES = 48
BOUNDARY_BYTES = 5


class DateSegments:
    """Segment boundaries per join key, collected from the ``cuts`` array of each row in ``date_ranges``.

    Keys and calendars are identified by hash. A collision merges their boundaries, which only shortens segments.
    """

    def __init__(self, date_ranges: DataFrame, join_keys: Sequence[str], cuts: Column):
        self._key = F.xxhash64(*join_keys).alias("key_hash")
        by_key = materialize(
            _collect_boundaries(date_ranges, self._key, cuts).withColumn(
                "calendar", F.xxhash64("cuts")
            )
        )
        self._keys = by_key.select(F.col("owner").alias("key_hash"), "calendar")
        calendars = by_key.select("calendar", "cuts").distinct()
        self._calendars = materialize(
            _collect_boundaries(calendars, F.col("calendar"), F.col("cuts")).toDF(
                "calendar", "cuts"
            )
        )
        stat_exprs = F.sum(CALENDAR_BYTES + BOUNDARY_BYTES * F.size("cuts")), F.max(
            F.size("cuts")
        )
        size_bytes, self._most_cuts = (
            stat or 0 for stat in self._calendars.agg(*stat_exprs).collect()[0]
        )
        self.is_small = fits_in_memory(
            date_ranges.sparkSession, max(size_bytes, KEY_BYTES * by_key.count())
        )

    def number(self, df: DataFrame) -> DataFrame:
        """Add each row's segment index as ``stretch``, without a shuffle. Rows with unknown keys may be dropped.

        If the boundaries are too large to broadcast, fall back to one segment per day.
        """
        if not self.is_small:
            return df.withColumn("stretch", F.unix_date("date"))
        indexed = (
            df.select("*", self._key, F.lit(0).alias("stretch"))
            .join(F.broadcast(self._keys), "key_hash")
            .join(F.broadcast(self._calendars), "calendar")
        )
        # Binary search for the number of boundaries on or before each date.
        for power in reversed(range(self._most_cuts.bit_length())):
            candidate = F.col("stretch") + 2**power
            should_advance = F.get("cuts", candidate - 1) <= F.col("date")
            indexed = indexed.withColumn(
                "stretch", F.when(should_advance, candidate).otherwise(F.col("stretch"))
            )
        return indexed.select(*df.columns, "stretch")


def _collect_boundaries(df: DataFrame, group_key: Column, cuts: Column) -> DataFrame:
    exploded = df.select(group_key.alias("owner"), F.explode(cuts).alias("cut"))
    return exploded.groupBy("owner").agg(
        F.sort_array(F.collect_set("cut")).alias("cuts")
    )
