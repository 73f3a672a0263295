"""Reports over the cleaned trips.

Every report takes the cleaned trips (the job's written ``trips/`` folder read back, or the
lazy plan) and counts repeated rows each time. Means of speeds are taken over the exact
fixed-point form (speed x 10000 as an integer), so they do not depend on partitioning.
Shares divide a group's count by a total computed over the already aggregated groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripsift.functions.speed import speed_e4
from tripsift.operators.quantiles import nearest_rank_quantiles


def trip_count() -> Column:
    return F.count(F.lit(1)).alias("trip_count")


def mean_speed(name: str = "avg_speed_mph") -> Column:
    """Exact mean of ``avg_speed_mph``: integer sum of speed x 10000, then divided."""
    s = F.sum(speed_e4(F.col("avg_speed_mph"))).cast("double")
    return ((s / F.count(F.lit(1)).cast("double")) / F.lit(10000.0)).alias(name)


def share_of(total_over: Window | None = None) -> Column:
    """``trip_count`` divided by the sum of ``trip_count`` over the window (all rows if
    none). Used only on aggregated rows."""
    w = total_over if total_over is not None else Window.partitionBy()
    return (F.col("trip_count") / F.sum("trip_count").over(w)).alias("share")


def vendor_daily_stats(trips: DataFrame) -> DataFrame:
    return trips.groupBy("VendorID", "pickup_date").agg(
        trip_count(),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("duration_sec").alias("avg_duration_sec"),
        F.sum("total_amount").alias("total_sum"),
    )


def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    agg = trips.groupBy("passenger_count").agg(
        trip_count(),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("total_amount").alias("avg_total"),
    )
    return agg.select("passenger_count", "trip_count", share_of(), "avg_distance", "avg_total")


def trip_speed_bands(trips: DataFrame) -> DataFrame:
    band = (F.floor(F.col("avg_speed_mph") / F.lit(5.0)) * 5).cast("bigint")
    agg = trips.groupBy(band.alias("band_mph")).agg(
        trip_count(), F.avg("trip_distance").alias("avg_distance")
    )
    return agg.select("band_mph", "trip_count", share_of(), "avg_distance")


def zone_net_flow(trips: DataFrame) -> DataFrame:
    """Daily pickups, dropoffs and net flow (dropoffs - pickups) per zone."""
    ends = trips.select(
        F.explode(
            F.array(
                F.struct(F.col("PULocationID").alias("location_id"), F.lit(1).alias("p"), F.lit(0).alias("d")),
                F.struct(F.col("DOLocationID").alias("location_id"), F.lit(0).alias("p"), F.lit(1).alias("d")),
            )
        ).alias("e"),
        "pickup_date",
    )
    agg = ends.groupBy(F.col("e.location_id").alias("location_id"), "pickup_date").agg(
        F.sum("e.p").cast("bigint").alias("pickups"), F.sum("e.d").cast("bigint").alias("dropoffs")
    )
    return agg.withColumn("net_flow", F.col("dropoffs") - F.col("pickups"))


def fare_per_mile_by_zone(trips: DataFrame) -> DataFrame:
    fpm = trips.select("PULocationID", (F.col("fare_amount") / F.col("trip_distance")).alias("fpm"))
    return nearest_rank_quantiles(
        fpm, ["PULocationID"], "fpm", {"median_fpm": "0.5", "p90_fpm": "0.9"},
        count_col="trip_count",
    )


def dropoff_borough_matrix(trips: DataFrame) -> DataFrame:
    agg = trips.groupBy("pickup_borough", "dropoff_borough").agg(
        trip_count(), F.avg("trip_distance").alias("avg_distance")
    )
    return agg.select(
        "pickup_borough", "dropoff_borough", "trip_count",
        share_of(Window.partitionBy("pickup_borough")), "avg_distance",
    )


def airport_trip_summary(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips from an airport zone (by pickup) or else to one (by dropoff)."""
    airports = zones.where(F.col("service_zone") == "Airports").select("LocationID").distinct()
    pu = airports.select(F.col("LocationID").alias("PULocationID"), F.lit(True).alias("pu_air"))
    do = airports.select(F.col("LocationID").alias("DOLocationID"), F.lit(True).alias("do_air"))
    flagged = trips.join(pu, "PULocationID", "left").join(do, "DOLocationID", "left")
    direction = F.when(F.col("pu_air"), F.lit("from_airport")).when(
        F.col("do_air"), F.lit("to_airport")
    )
    location = F.when(F.col("pu_air"), F.col("PULocationID")).otherwise(F.col("DOLocationID"))
    return (
        flagged.where(direction.isNotNull())
        .groupBy(direction.alias("direction"), location.alias("location_id"))
        .agg(
            trip_count(),
            F.avg("total_amount").alias("avg_total"),
            F.avg("duration_sec").alias("avg_duration_sec"),
        )
    )


def hourly_speed_by_date(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pickup_date", "pickup_hour").agg(trip_count(), mean_speed())


def top_routes(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (pickup, dropoff) pairs; ties by smaller ids."""
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(trip_count(), mean_speed())
    order = [F.col("trip_count").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()]
    top = pairs.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "PULocationID", "DOLocationID", "trip_count", "avg_speed_mph",
    )


def daily_trip_volume(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pickup_date").agg(
        trip_count(),
        F.sum("trip_distance").alias("total_distance"),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("total_amount").alias("total_sum"),
        F.avg("duration_sec").alias("avg_duration_sec"),
        mean_speed(),
    )


def weekday_hour_profile(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pickup_dow", "pickup_hour").agg(
        trip_count(), F.avg("duration_sec").alias("avg_duration_sec"), mean_speed()
    )


def borough_hourly_speed(trips: DataFrame) -> DataFrame:
    return trips.groupBy("pickup_borough", "pickup_hour").agg(trip_count(), mean_speed())


def zone_pair_flows(trips: DataFrame) -> DataFrame:
    return trips.groupBy("PULocationID", "DOLocationID").agg(
        trip_count(),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("duration_sec").alias("avg_duration_sec"),
        mean_speed(),
    )


def pickup_zone_revenue(trips: DataFrame) -> DataFrame:
    agg = trips.groupBy("PULocationID", "pickup_borough", "pickup_zone").agg(
        trip_count(),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("total_amount").alias("total_sum"),
    )
    return agg.withColumn("mean_total", F.col("total_sum") / F.col("trip_count"))


def _ranked(counts: DataFrame, by: list[str], k: int) -> DataFrame:
    """Rows ranked 1..k within ``by`` by count descending, ties to the smaller zone id.

    The rank filter lets Spark keep only the top ``k`` rows per group before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(F.col("trip_count").desc(), F.col("PULocationID").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_pickup_zones_per_borough(trips: DataFrame, k: int = 5) -> DataFrame:
    counts = trips.groupBy("pickup_borough", "PULocationID").agg(trip_count())
    return _ranked(counts, ["pickup_borough"], k).select(
        "pickup_borough", "rank", "PULocationID", "trip_count"
    )


def daily_zone_rank(trips: DataFrame, k: int = 10) -> DataFrame:
    counts = trips.groupBy("pickup_date", "PULocationID").agg(trip_count())
    counts = counts.withColumn("share", share_of(Window.partitionBy("pickup_date")))
    return _ranked(counts, ["pickup_date"], k).select(
        "pickup_date", "rank", "PULocationID", "trip_count", "share"
    )


def payment_mix_by_vendor(trips: DataFrame) -> DataFrame:
    agg = trips.groupBy("VendorID", "payment_type").agg(
        trip_count(), F.avg("total_amount").alias("mean_total")
    )
    return agg.select(
        "VendorID", "payment_type", "trip_count", share_of(Window.partitionBy("VendorID")),
        "mean_total",
    )


def distance_histogram(trips: DataFrame, last_bin: int = 50) -> DataFrame:
    b = F.least(F.floor("trip_distance"), F.lit(last_bin)).cast("bigint")
    agg = trips.groupBy(b.alias("bin")).agg(trip_count(), mean_speed())
    return agg.select("bin", "trip_count", "avg_speed_mph", share_of())


def speed_quantiles_per_hour(trips: DataFrame) -> DataFrame:
    """The extremes are the quantiles 0 and 1, so the trips are read once."""
    return nearest_rank_quantiles(
        trips, ["pickup_hour"], "avg_speed_mph",
        {"min_mph": "0", "median_mph": "0.5", "p90_mph": "0.9", "max_mph": "1"}, count_col="trip_count",
    )


def _slot_hour(date_col: str = "pickup_date", hour_col: str = "pickup_hour") -> Column:
    """Hours since the epoch of an hour slot (pickup date and hour)."""
    days = F.datediff(F.to_date(F.col(date_col)), F.lit("1970-01-01").cast("date"))
    return days.cast("bigint") * 24 + F.col(hour_col)


def rolling_zone_volume(trips: DataFrame, window_hours: int = 24) -> DataFrame:
    """Trips per zone and hour slot, and the trailing total over ``window_hours`` slots.

    The window runs over per-slot counts (one row per zone and hour with trips), never
    over trips, so a busy zone adds rows only as hours pass.
    """
    counts = trips.groupBy("PULocationID", "pickup_date", "pickup_hour").agg(trip_count())
    w = (
        Window.partitionBy("PULocationID")
        .orderBy(_slot_hour())
        .rangeBetween(-(window_hours - 1), 0)
    )
    return counts.withColumn("trips_24h", F.sum("trip_count").over(w).cast("bigint"))


def hourly_volume_anomalies(trips: DataFrame, threshold: float = 3.0) -> DataFrame:
    slots = trips.groupBy("pickup_date", "pickup_hour", "pickup_dow").agg(trip_count())
    w = Window.partitionBy("pickup_dow", "pickup_hour")
    out = (
        slots.withColumn("baseline_mean", F.avg("trip_count").over(w))
        .withColumn("baseline_std", F.stddev_pop("trip_count").over(w))
        .withColumn(
            "z",
            F.when(
                F.col("baseline_std") != 0,
                (F.col("trip_count") - F.col("baseline_mean")) / F.col("baseline_std"),
            ),
        )
    )
    return out.withColumn(
        "anomaly", F.coalesce(F.abs(F.col("z")) > F.lit(threshold), F.lit(False))
    ).select(
        "pickup_date", "pickup_hour", "pickup_dow", "trip_count", "baseline_mean",
        "baseline_std", "z", "anomaly",
    )


def zone_hour_speed_index(trips: DataFrame) -> DataFrame:
    agg = trips.groupBy("PULocationID", "pickup_hour").agg(
        trip_count(), F.sum(speed_e4(F.col("avg_speed_mph"))).alias("e4")
    )
    zone = Window.partitionBy("PULocationID")
    avg = (F.col("e4").cast("double") / F.col("trip_count").cast("double")) / F.lit(10000.0)
    zavg = (
        F.sum("e4").over(zone).cast("double") / F.sum("trip_count").over(zone).cast("double")
    ) / F.lit(10000.0)
    out = agg.select(
        "PULocationID", "pickup_hour", "trip_count", avg.alias("avg_speed_mph"),
        zavg.alias("zone_avg_speed_mph"),
    )
    return out.withColumn(
        "speed_index",
        F.when(
            F.col("zone_avg_speed_mph") != 0,
            F.col("avg_speed_mph") / F.col("zone_avg_speed_mph"),
        ),
    )


def approx_speed_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per hour: exact count and p50/p90/p99 from a bounded-memory quantile sketch whose
    rank error is at most ``1 / accuracy`` of the hour's rows."""
    return trips.groupBy("pickup_hour").agg(
        trip_count(),
        F.percentile_approx("avg_speed_mph", [0.5, 0.9, 0.99], accuracy).alias("q"),
    ).select(
        "pickup_hour", "trip_count", F.col("q")[0].alias("p50_mph"),
        F.col("q")[1].alias("p90_mph"), F.col("q")[2].alias("p99_mph"),
    )


def approx_distinct_routes(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: exact trips and a HyperLogLog++ estimate of distinct zone pairs."""
    return trips.groupBy("pickup_date").agg(
        trip_count(),
        F.greatest(
            F.lit(1).cast("bigint"),
            F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd),
        ).alias("distinct_routes"),
    )


def approx_heavy_pickup_zones(trips: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pickup zones holding at least ``min_share`` of all trips.

    Trips are counted per zone in one pass; the counts are exact, which is the best estimate.
    """
    counted = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("est_count"))
    total = F.sum("est_count").over(Window.partitionBy())
    return (
        counted.withColumn("n", total)
        .where(F.col("est_count") >= F.lit(min_share) * F.col("n"))
        .select("PULocationID", "est_count")
    )
