"""Per-trip tip and speed reports.

Each trip's tip share is compared with three means: over all trips, over the
trip's vendor, and over strictly longer trips picked up on the same day. The
speed of each trip is compared with its vendor's mean duration and ranked
within its vendor.

Plan shape (all means skip NULL shares and count repeated rows):

* the global mean is a scalar subquery: aggregated once (partial per task, one
  final merge) and inlined as a value, with no join;
* vendor means are a grouped aggregate, staged to a file and joined back with a
  NULL-safe key, so the planner broadcasts them only when they are small;
* "strictly longer, same day" never becomes an inequality self-join: shares are
  first summed per (day, distance), then running sums over distances, longest
  first and excluding the current distance, give each (day, distance) the sum
  and count of its peers. That lookup is keyed by (day, distance), bounded by
  days x distinct distances, staged and joined back by equality;
* the per-vendor speed rank uses ``ordered_scan`` over the distinct speeds of
  each vendor, never a window over a handful of vendors;
* the per-trip output is deduplicated on trip_id only at the end, on the few
  report columns, because rows sharing a trip_id are identical copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.trip_math import round4, tip_share, trip_minutes
from tripflow.operators.ordered import ordered_scan
from tripflow.schemas import PICKUP
from tripflow.session import stage_table

SHARE = "_share"
MINUTES = "_minutes"
SPEED = "_speed"
RANGES_PER_MILE = 10
_SUM = "decimal(37,15)"


def with_trip_measures(trips: DataFrame) -> DataFrame:
    """The columns the reports need, plus exact share, minutes and speed."""
    minutes = trip_minutes()
    return trips.select(
        "trip_id",
        "VendorID",
        PICKUP,
        "trip_distance",
        tip_share().alias(SHARE),
        minutes.alias(MINUTES),
        F.try_divide(F.col("trip_distance"), minutes).alias(SPEED),
    )


def global_mean_share(measures: DataFrame) -> DataFrame:
    """One row: the mean of all non-NULL shares."""
    return measures.agg(F.avg(SHARE).alias("_global_share"))


def vendor_means(measures: DataFrame) -> DataFrame:
    """Per vendor (NULL a group): mean share, mean minutes and trips with a speed, staged.

    The sum and count of the shares are kept too, so the global mean needs no scan of its own.
    """
    agg = measures.groupBy("VendorID").agg(
        F.avg(SHARE).alias("_vendor_share"),
        F.avg(MINUTES).alias("_vendor_minutes"),
        F.count(SPEED).alias("_with_speed"),
        F.sum(SHARE).alias("_share_sum"),
        F.count(SHARE).alias("_share_count"),
    )
    return stage_table(agg, "vendor-means")


def _day_key(same_date: bool):
    return F.to_date(PICKUP) if same_date else F.dayofmonth(PICKUP)


def longer_peer_means(measures: DataFrame, same_date: bool = False) -> DataFrame:
    """Per (pickup day, distance): the mean share of strictly longer trips that day.

    ``same_date`` keys on the calendar date; otherwise on the day of month,
    mixing months. Returns ``_peer_day, trip_distance, _peer_share``.

    Distances are summed in two levels: within a range of a tenth of a mile, and over the
    totals of all longer ranges. So no task holds all distances of a day.
    """
    keyed = measures.where(F.col(PICKUP).isNotNull() & F.col("trip_distance").isNotNull())
    per_distance = keyed.groupBy(_day_key(same_date).alias("_peer_day"), "trip_distance").agg(
        F.sum(SHARE).alias("_s"), F.count(SHARE).alias("_n")
    )
    # NaN sorts after every number, so it belongs to the last range.
    number = F.nanvl("trip_distance", F.lit(float("inf")))
    per_distance = stage_table(per_distance.withColumn("_range", F.floor(number * RANGES_PER_MILE)), "distance-shares")

    def of_longer(order: str, *groups: str) -> list[Column]:
        longer = Window.partitionBy(*groups).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(c).over(longer), F.lit(0)) for c in ("_s", "_n")]

    ranges = per_distance.groupBy("_peer_day", "_range").agg(F.sum("_s").alias("_s"), F.sum("_n").alias("_n"))
    beyond, n_beyond = of_longer("_range", "_peer_day")
    ranges = ranges.select("_peer_day", "_range", beyond.cast(_SUM).alias("_beyond"), n_beyond.alias("_n_beyond"))
    inside, n_inside = of_longer("trip_distance", "_peer_day", "_range")
    peers = per_distance.select("_peer_day", "_range", "trip_distance", inside.cast(_SUM).alias("_inside"), n_inside.alias("_n_inside"))
    share = F.try_divide(F.col("_inside") + F.col("_beyond"), F.col("_n_inside") + F.col("_n_beyond"))
    peers = peers.join(ranges, ["_peer_day", "_range"]).select("_peer_day", "trip_distance", share.alias("_peer_share"))
    return stage_table(peers, "longer-peers")


def with_global_diff(measures: DataFrame, means: DataFrame | None = None) -> DataFrame:
    """Add ``_global_share``, the mean share of all trips, as a scalar subquery.

    It is put together from ``means`` (see ``vendor_means``) where these are at hand.
    """
    if means is None:
        mean = global_mean_share(measures)
    else:
        mean = means.agg(F.try_divide(F.sum("_share_sum"), F.sum("_share_count")).alias("_global_share"))
    return measures.withColumn("_global_share", mean.scalar())


def with_vendor_means(measures: DataFrame, means: DataFrame | None = None) -> DataFrame:
    means = means if means is not None else vendor_means(measures)
    m = means.drop("_share_sum", "_share_count").withColumnRenamed("VendorID", "_vendor_key")
    return measures.join(m, measures["VendorID"].eqNullSafe(m["_vendor_key"]), "left").drop("_vendor_key")


def with_peer_means(measures: DataFrame, same_date: bool = False, peers: DataFrame | None = None) -> DataFrame:
    peers = peers if peers is not None else longer_peer_means(measures, same_date)
    keyed = measures.withColumn("_peer_day", _day_key(same_date))
    return keyed.join(peers, ["_peer_day", "trip_distance"], "left").drop("_peer_day")


def speed_flag_column():
    """1 when distance/minutes exceeds distance/vendor-mean-minutes, else 0 (NULLs too)."""
    vendor_speed = F.try_divide(F.col("trip_distance"), F.col("_vendor_minutes"))
    return F.when((F.col(SPEED) - vendor_speed) > 0, 1).otherwise(0).cast("int")


def with_speed_rank(measures: DataFrame, source: DataFrame) -> DataFrame:
    """Add ``speed_rank``: 1 + rows of the same vendor with a strictly higher
    speed; NULL speeds share the rank after the vendor's last non-NULL speed.

    ``measures`` has the vendor means joined on, which count the trips with a speed.
    ``source`` holds the same trips without joined columns, so the ranking reads only
    what it needs.
    """
    speeds = source.where(F.col(SPEED).isNotNull()).groupBy("VendorID", SPEED).agg(F.count(F.lit(1)).alias("_n"))
    scanned = ordered_scan(
        speeds, ["VendorID"], [F.col(SPEED).desc()], "_n", "_faster", op="sum", inclusive=False
    )
    ranks = scanned.select(
        F.col("VendorID").alias("_rank_vendor"),
        F.col(SPEED).alias("_rank_speed"),
        (F.col("_faster") + 1).alias("_rank"),
    )
    out = measures.join(
        ranks,
        measures["VendorID"].eqNullSafe(ranks["_rank_vendor"]) & (measures[SPEED] == ranks["_rank_speed"]),
        "left",
    )
    rank = F.when(F.col(SPEED).isNotNull(), F.col("_rank")).otherwise(F.col("_with_speed") + 1)
    return out.withColumn("speed_rank", rank.cast("bigint")).drop("_rank_vendor", "_rank_speed", "_rank")


def one_row_per_trip(report: DataFrame) -> DataFrame:
    """Keep one row per trip_id; copies of a trip give identical report rows."""
    return report.dropDuplicates(["trip_id"])


# ------------------------------------------------------------ reports

def tip_share_report(trips: DataFrame) -> DataFrame:
    m = with_trip_measures(trips)
    return one_row_per_trip(m.select("trip_id", round4(F.col(SHARE)).alias("tip_share")))


def tip_share_vs_global(trips: DataFrame) -> DataFrame:
    m = with_global_diff(with_trip_measures(trips))
    diff = round4(F.col(SHARE) - F.col("_global_share")).alias("diff_global")
    return one_row_per_trip(m.select("trip_id", diff))


def tip_share_vs_vendor(trips: DataFrame) -> DataFrame:
    m = with_vendor_means(with_trip_measures(trips))
    diff = round4(F.col(SHARE) - F.col("_vendor_share")).alias("diff_vendor")
    return one_row_per_trip(m.select("trip_id", diff))


def tip_share_vs_longer(trips: DataFrame, same_date: bool = False) -> DataFrame:
    m = with_peer_means(with_trip_measures(trips), same_date)
    name = "diff_longer_same_date" if same_date else "diff_longer"
    diff = round4(F.col(SHARE) - F.col("_peer_share")).alias(name)
    return one_row_per_trip(m.select("trip_id", diff))


def trip_speed_report(trips: DataFrame) -> DataFrame:
    m = with_trip_measures(trips)
    return one_row_per_trip(
        m.select("trip_id", F.col(MINUTES).alias("minutes"), F.col(SPEED).alias("speed"))
    )


def speed_flag_report(trips: DataFrame) -> DataFrame:
    m = with_vendor_means(with_trip_measures(trips))
    return one_row_per_trip(m.select("trip_id", speed_flag_column().alias("speed_flag")))


def speed_rank_report(trips: DataFrame) -> DataFrame:
    base = with_trip_measures(trips)
    m = with_speed_rank(with_vendor_means(base), source=base)
    return one_row_per_trip(m.select("trip_id", "speed_rank"))


def trip_report(trips: DataFrame) -> DataFrame:
    """Share, its differences from the global, vendor and longer-same-day means,
    and the 0/1 speed flag, one row per trip."""
    base = with_trip_measures(trips)
    means = vendor_means(base)
    m = with_vendor_means(with_global_diff(base, means), means)
    m = with_peer_means(m, same_date=False, peers=longer_peer_means(base, same_date=False))
    return one_row_per_trip(
        m.select(
            "trip_id",
            round4(F.col(SHARE)).alias("tip_share"),
            round4(F.col(SHARE) - F.col("_global_share")).alias("diff_global"),
            round4(F.col(SHARE) - F.col("_vendor_share")).alias("diff_vendor"),
            round4(F.col(SHARE) - F.col("_peer_share")).alias("diff_longer"),
            speed_flag_column().alias("speed_flag"),
        )
    )


def trip_report_stated(trips: DataFrame) -> DataFrame:
    """As ``trip_report`` with same-date peers and a true speed rank.

    Every aggregate (global, vendor and peer means, the rank) reads the plain
    per-trip measures; the joins only attach their results.
    """
    base = with_trip_measures(trips)
    means = vendor_means(base)
    m = with_vendor_means(with_global_diff(base, means), means)
    m = with_peer_means(m, same_date=True, peers=longer_peer_means(base, same_date=True))
    m = with_speed_rank(m, source=base)
    return one_row_per_trip(
        m.select(
            "trip_id",
            round4(F.col(SHARE)).alias("tip_share"),
            round4(F.col(SHARE) - F.col("_global_share")).alias("diff_global"),
            round4(F.col(SHARE) - F.col("_vendor_share")).alias("diff_vendor"),
            round4(F.col(SHARE) - F.col("_peer_share")).alias("diff_longer_same_date"),
            "speed_rank",
        )
    )
