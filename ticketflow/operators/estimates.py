"""Sketch-based estimates, trend fitting, anomaly flags and audit sampling.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Spark's Greenwald-Khanna summaries (``percentile_approx``). Both are
mergeable aggregate buffers of fixed size per group, so a group holding a
third of all rows costs the same memory as a small one and is combined
map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.functions.calendar import event_fields, utc_date, with_event_fields

# Relative standard deviation of the HyperLogLog++ sketches. 0.02 uses 4096
# registers (about 3 KB per group) and keeps a 10% error beyond five standard
# deviations.
DISTINCT_RSD = 0.02

# Accuracy of the quantile summaries: the rank error is at most n / accuracy,
# that is 0.1% of the group.
QUANTILE_ACCURACY = 1000


def approx_distinct_plates_per_month(valid: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per event (year, month): exact valid tickets and estimated distinct plates."""
    valid = with_event_fields(valid)
    ev = event_fields()
    return (
        valid.select(ev.year.alias("year"), ev.month.alias("month"), "license_plate")
        .filter(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("ticket_count"),
            F.approx_count_distinct("license_plate", rsd).alias("approx_plates"),
        )
    )


def approx_officer_distinct_plates(valid: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per issuing officer id: exact valid tickets and estimated distinct plates."""
    return valid.groupBy("officer_id").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.approx_count_distinct("license_plate", rsd).alias("approx_plates"),
    )


def approx_reading_quantiles(valid: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per posted limit: median, 90th and 99th percentile radar reading."""
    q = F.percentile_approx("recorded_mph_over_limit", [0.5, 0.9, 0.99], accuracy)
    return (
        valid.filter(F.col("recorded_mph_over_limit").isNotNull())
        .groupBy("speed_limit")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("speed_limit", "n", *[F.col("_q")[i].alias(c) for i, c in enumerate(["p50", "p90", "p99"])])
    )


def approx_load_latency_quantiles(tickets: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per UTC load month: median and 95th percentile seconds from ticket time to load."""
    tickets = with_event_fields(tickets)
    ev = event_fields()
    latency = F.floor((F.unix_micros("loaded_at") - F.unix_micros(ev.ts)) / F.lit(1_000_000)).cast("long")
    load_day = utc_date("loaded_at")
    q = F.percentile_approx("latency_seconds", [0.5, 0.95], accuracy)
    return (
        tickets.select(
            F.year(load_day).alias("load_year"), F.month(load_day).alias("load_month"),
            latency.alias("latency_seconds"),
        )
        .filter(F.col("latency_seconds").isNotNull())
        .groupBy("load_year", "load_month")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("load_year", "load_month", "n", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p95_seconds"))
    )


def monthly_trend_fit(valid: DataFrame, base_year: int = 2020) -> DataFrame:
    """Least-squares line through the monthly valid-ticket counts.

    ``x`` counts months from January of ``base_year``. Slope and intercept come
    from population covariance and variance; ``r2`` is the squared correlation,
    which equals 1 - residual / total sum of squares for a fitted line with an
    intercept. All are null below two points; ``r2`` is null for flat counts.
    """
    valid = with_event_fields(valid)
    ev = event_fields()
    monthly = (
        valid.select(ev.year.alias("year"), ev.month.alias("month"))
        .filter(F.col("year").isNotNull())
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).cast("double").alias("c"))
        .select(((F.col("year") - base_year) * 12 + F.col("month") - 1).cast("double").alias("x"), "c")
    )
    stats = monthly.agg(
        F.count(F.lit(1)).alias("months"),
        F.covar_pop("x", "c").alias("sxy"),
        F.var_pop("x").alias("sxx"),
        F.var_pop("c").alias("syy"),
        F.avg("x").alias("mx"),
        F.avg("c").alias("my"),
    )
    enough = F.col("months") >= 2
    slope = F.when(enough, F.col("sxy") / F.col("sxx"))
    return stats.select(
        "months",
        slope.alias("slope"),
        F.when(enough, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(enough & (F.col("syy") > 0),
               F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))).alias("r2"),
    )


def officer_count_anomalies(valid: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Months where an officer id wrote unusually many or few tickets against its own history.

    Counts per (officer id, month) come from one partial aggregate; the mean
    and population deviation are a window per officer id over that officer's
    months only, so a window partition holds at most one row per month.
    """
    valid = with_event_fields(valid)
    ev = event_fields()
    monthly = (
        valid.select("officer_id", ev.year.alias("year"), ev.month.alias("month"))
        .filter(F.col("year").isNotNull())
        .groupBy("officer_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("ticket_count"))
    )
    per_officer = Window.partitionBy("officer_id")
    mean = F.avg("ticket_count").over(per_officer)
    sd = F.stddev_pop("ticket_count").over(per_officer)
    z = F.when(sd > 0, (F.col("ticket_count") - mean) / sd)
    return monthly.withColumn("z_score", z).withColumn(
        "is_anomaly", F.coalesce(F.abs("z_score") > F.lit(threshold), F.lit(False))
    )


def audit_sample(valid: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A random sample of valid tickets for manual audit, in proportion per officer id.

    Four times the rows are drawn at random; of these each officer keeps their share,
    rounded up or down at random. An officer whose share is below one row keeps each
    row with the chance ``fraction``, so that officers with few tickets are audited as
    often as others. Only the drawn rows are shuffled, and a large officer's are split into
    random parts with a share each. The same input files and seed give the same
    sample.
    """
    counts = valid.groupBy(F.col("officer_id").alias("_officer")).agg(F.count(F.lit(1)).alias("_n"))
    drawn = valid.sample(withReplacement=False, fraction=min(1.0, 4 * fraction), seed=seed)
    drawn = drawn.withColumn("_order", F.rand(seed + 1))
    rounding = F.pmod(F.xxhash64("officer_id", F.lit(seed)), F.lit(1_000_000)) / 1_000_000
    parts = 1 + F.floor(F.col("_n") * fraction / 100_000)
    shared = (
        drawn.join(counts, F.col("officer_id").eqNullSafe(F.col("_officer")))
        .withColumn("_share", F.floor(F.col("_n") * fraction + rounding))
        .withColumn("_parts", parts)
        .withColumn("_part", F.floor(F.col("_order") * F.col("_parts")))
    )
    upto = [F.floor((F.col("_part") + i) * F.col("_share") / F.col("_parts")) for i in (0, 1)]
    place = F.row_number().over(Window.partitionBy("officer_id", "_part").orderBy("_order"))
    expected = F.col("_n") * fraction
    by_chance = (F.col("_order") < fraction / min(1.0, 4 * fraction)) & (F.col("_place") <= expected + 4 * F.sqrt(expected) + 1)
    kept = F.when(expected < 1, by_chance).otherwise(F.col("_place") <= upto[1] - upto[0])
    return shared.withColumn("_place", place).where(kept).select(*valid.columns)
