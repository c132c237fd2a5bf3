"""Feed health metrics: delays, devices, codes and the shape of forwarded readings.

Every metric is a grouped aggregation whose partial results merge map-side
(counts, sums, min/max, HyperLogLog, quantile sketches), so one hot device or
channel costs a share of each task, never a task of its own. Messages are parsed
where they are read: repeated copies of a record are left out afterwards, when only
the few small columns a metric needs are still there to shuffle.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocoline.config import CHANNEL_CODES, READING_FIELD, SHARED_CODE, SHARED_FIELD
from tocoline.functions import jsontext as J
from tocoline.functions.text import decode_utf8
from tocoline.operators import archive as A
from tocoline.operators import messages as M
from tocoline.operators import sessions as SS

PERCENTILE_ACCURACY = 1000  # rank error at most 1/1000 of the group
DISTINCT_RSD = 0.01  # HyperLogLog relative standard deviation
# Codes of heart rates, the mother's last.
RATE_CODES = (*CHANNEL_CODES, "mhr")


def checked(records: DataFrame) -> DataFrame:
    """Records decoded and validated (parse columns kept), with any copies among them."""
    return M.check_messages(M.decode_values(records))


def with_lag(checked: DataFrame) -> DataFrame:
    """Accepted records whose start time is a JSON integer, with ``lag_ms`` = Kafka time - start."""
    start = M.start_time_text()
    return (
        checked.where(F.col("error").isNull())
        .withColumn("start_ms", F.when(start.rlike("^-?[0-9]+$"), start.try_cast("bigint")))
        .where(F.col("start_ms").isNotNull())
        .withColumn("lag_ms", F.unix_millis("timestamp") - F.col("start_ms"))
    )


def ingest_lag_percentiles(checked: DataFrame) -> DataFrame:
    """Hourly producer-to-broker delay with approximate percentiles."""
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY)
    return (
        A.first_copies(with_lag(checked).select(*A.RECORD_KEY, "timestamp", "lag_ms"))
        .groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"), F.max("lag_ms").alias("max_lag_ms"))
        .select(
            "hour",
            "records",
            F.col("q")[0].alias("p50_ms"),
            F.col("q")[1].alias("p95_ms"),
            F.col("q")[2].alias("p99_ms"),
            "max_lag_ms",
        )
    )


def late_messages(checked: DataFrame, late_after_ms: int = 60_000) -> DataFrame:
    """Messages started far before (``late``) or after (``ahead``) their Kafka time."""
    kind = F.when(F.col("lag_ms") > late_after_ms, "late").when(F.col("lag_ms") < 0, "ahead")
    found = with_lag(checked).withColumn("kind", kind).where(F.col("kind").isNotNull())
    return (
        A.first_copies(found.select(*A.RECORD_KEY, "key", "lag_ms", "kind"))
        .select("partition", "offset", decode_utf8(F.col("key")).alias("device"), "lag_ms", "kind")
    )


def record_flags(checked: DataFrame) -> DataFrame:
    """Per record, in one pass: accepted, shared reading found, and a pair flag per channel.

    Components are derived for every row and only count when the record is
    accepted, so accepted and rejected records need no separate branches. Copies of
    a record count once.
    """
    parsed = M.parse_checked(checked)
    comp = F.col("component")
    accepted = F.col("error").isNull()
    uterine = accepted & J.last_field(comp, SHARED_CODE, SHARED_FIELD).isNotNull()
    flags = [
        (uterine & J.last_field(comp, ch, READING_FIELD).isNotNull()).alias(f"{ch}_pair")
        for ch in CHANNEL_CODES
    ]
    keep = [c for c in ("key", "day") if c in parsed.columns]
    return A.first_copies(
        parsed.select(
            *A.RECORD_KEY, *keep, accepted.alias("accepted"), uterine.alias("with_utrine"), *flags
        )
    )


def device_completeness(checked: DataFrame) -> DataFrame:
    """Per device: records, accepted, with a shared reading, and pairs per channel."""

    def total(c: str):
        return F.sum(F.col(c).cast("bigint")).alias(c)

    return (
        record_flags(checked)
        .groupBy(decode_utf8(F.col("key")).alias("device"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            total("accepted"),
            total("with_utrine"),
            *[F.sum(F.col(f"{ch}_pair").cast("bigint")).alias(f"{ch}_pairs") for ch in CHANNEL_CODES],
        )
    )


def device_counts(once: DataFrame) -> DataFrame:
    """Records per device; records without a key form one group with device NULL."""
    return once.groupBy(decode_utf8(F.col("key")).alias("device")).agg(F.count(F.lit(1)).alias("records"))


def top_devices(once: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` devices with most records, with their share of all records.

    One aggregation gives every device's count (and the keyless records); the
    total is a scalar subquery over those counts and the ranking a global top-n
    (``TakeOrderedAndProject``), which keeps ``n`` rows per task.
    """
    counts = device_counts(once)
    total = counts.select(F.sum("records")).scalar()
    order = [F.desc("records"), F.asc("device")]
    top = counts.where(F.col("device").isNotNull()).orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "device",
        "records",
        (F.col("records") / total).alias("share"),
    )


def distinct_devices_hourly(once: DataFrame) -> DataFrame:
    """Records and approximate distinct devices per hour of Kafka time."""
    return (
        once.where(F.col("key").isNotNull())
        .groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.approx_count_distinct("key", DISTINCT_RSD).alias("devices"),
        )
    )


def code_census(checked: DataFrame) -> DataFrame:
    """Every component code seen in accepted messages, compared exactly.

    Codes are first counted inside each record, so no records are told apart later.
    """
    parsed = M.parse_checked(checked.where(F.col("error").isNull()))
    once = A.first_copies(parsed.select(*A.RECORD_KEY, F.col("component.code").alias("codes")))
    inside = (
        once.select(*A.RECORD_KEY, F.explode("codes").alias("code"))
        .groupBy(*A.RECORD_KEY, "code")
        .agg(F.count(F.lit(1)).alias("elements"))
    )
    used = list(CHANNEL_CODES) + [SHARED_CODE]
    return (
        inside.groupBy("code")
        .agg(F.sum("elements").alias("elements"), F.count(F.lit(1)).alias("records"))
        .withColumn("used", F.col("code").isin(used))
    )


def forwarded_readings(checked: DataFrame) -> DataFrame:
    """``channel``, ``reading`` and ``kind`` for the hr of each channel and the utrine value of
    accepted records, with the records' coordinates and any copies."""
    parsed = M.parse_checked(checked.where(F.col("error").isNull()))
    comp = F.col("component")
    readings = F.array(
        *[
            F.struct(F.lit(ch).alias("channel"), J.last_field(comp, ch, READING_FIELD).alias("reading"))
            for ch in CHANNEL_CODES
        ],
        F.struct(F.lit(SHARED_CODE).alias("channel"), J.last_field(comp, SHARED_CODE, SHARED_FIELD).alias("reading")),
    )
    found = F.filter(readings, lambda r: r["reading"].isNotNull())
    return parsed.select(*A.RECORD_KEY, F.inline(found)).withColumn(
        "kind", J.json_kind(F.col("reading"))
    )


def reading_shape_census(checked: DataFrame) -> DataFrame:
    """Per channel and JSON kind: readings and the longest JSON text."""
    shapes = forwarded_readings(checked).select(
        *A.RECORD_KEY, "channel", "kind", F.char_length("reading").alias("chars")
    )
    return A.first_copies(shapes, "channel").groupBy("channel", "kind").agg(
        F.count(F.lit(1)).alias("readings"),
        F.max("chars").cast("int").alias("max_chars"),
    )


def numeric_readings(checked: DataFrame) -> DataFrame:
    """``channel`` and ``x`` for each forwarded reading that is a plain JSON number."""
    numbers = (
        forwarded_readings(checked)
        .where(F.col("kind").isin("integer", "decimal"))
        .select(*A.RECORD_KEY, "channel", F.col("reading").try_cast("double").alias("x"))
    )
    return A.first_copies(numbers, "channel")


def numeric_reading_stats(checked: DataFrame) -> DataFrame:
    """Per channel: count, min, max and mean of plain numeric readings."""
    return numeric_readings(checked).groupBy("channel").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("x").alias("min_reading"),
        F.max("x").alias("max_reading"),
        F.avg("x").alias("mean_reading"),
    )


def reading_quantiles(checked: DataFrame) -> DataFrame:
    """Per channel: approximate 10th, 50th and 90th percentiles of numeric readings."""
    q = F.percentile_approx("x", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        numeric_readings(checked)
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
        .select(
            "channel",
            "readings",
            F.col("q")[0].alias("p10"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p90"),
        )
    )


def channel_coverage_daily(checked: DataFrame) -> DataFrame:
    """Per device and UTC day: accepted messages and the share yielding each pair.

    A channel whose share drops for one device points at a detached transducer;
    a low ``utrine`` share drops every channel of that device.
    """
    flags = record_flags(checked.withColumn("day", F.to_date("timestamp")))
    accepted = flags.where(F.col("accepted"))

    def share(c: str):
        return F.avg(F.col(c).cast("double")).alias(c.replace("_pair", "") + "_share")

    return accepted.groupBy(decode_utf8(F.col("key")).alias("device"), "day").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.avg(F.col("with_utrine").cast("double")).alias("utrine_share"),
        *[share(f"{ch}_pair") for ch in CHANNEL_CODES],
    )


def _reading_events(parsed: DataFrame) -> DataFrame:
    comp = F.col("component")
    found = F.filter(
        F.array(
            *[F.when(J.last_field(comp, ch, READING_FIELD).isNotNull(), F.lit(ch)) for ch in CHANNEL_CODES],
            F.when(J.last_field(comp, SHARED_CODE, SHARED_FIELD).isNotNull(), F.lit(SHARED_CODE)),
        ),
        lambda c: c.isNotNull(),
    )
    return parsed.select(decode_utf8(F.col("key")).alias("device"), "timestamp", F.explode(found).alias("channel"))


def channel_signal_loss(checked: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Channel silences during which the device itself never went quiet longer than the gap.

    The device's accepted messages form activity sessions (gap-sized buckets,
    each mapped to its session). A silence is signal loss when the session that
    holds its last reading also reaches its next one: an equi-join on (device,
    bucket of the last reading), no range join.
    """
    parsed = M.parse_checked(checked.where(F.col("error").isNull() & F.col("key").isNotNull()))
    silences = channel_reading_gaps(checked, gap_minutes)
    gap_ms = gap_minutes * 60_000
    activity = SS.bucket_sessions(
        SS.bucket_summary(parsed.select(decode_utf8(F.col("key")).alias("device"), "timestamp"), gap_minutes),
        gap_minutes,
    )
    keyed = silences.withColumn("bucket", F.floor(F.unix_millis("last_before") / F.lit(gap_ms)))
    return (
        keyed.join(activity, ["device", "bucket"])
        .where(F.col("session_end") >= F.col("first_after"))
        .select("device", "channel", "last_before", "first_after", "silent_minutes")
    )


def channel_reading_gaps(checked: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Per device and channel, silences longer than ``gap_minutes`` between readings.

    A reading counts when the accepted message holds that channel's value (for
    ``utrine`` its shared reading), whether or not a pair is formed. Readings are
    reduced to gap-sized time buckets before anything is ordered, so a device
    sending a large share of the feed is no harder than any other. Only the first
    and last time in a bucket matter, which copies of a record don't change.
    """
    parsed = M.parse_checked(checked.where(F.col("error").isNull() & F.col("key").isNotNull()))
    gaps = SS.gaps_between(_reading_events(parsed), gap_minutes, ("device", "channel"))
    return gaps.withColumn(
        "silent_minutes",
        (F.unix_millis("first_after") - F.unix_millis("last_before")) / F.lit(60_000.0),
    )


def _heart_rate(reading: Column) -> Column:
    """A reading's rate: the number, or the mean of an array's numbers, rounded half up.

    Null for other readings and where there is no signal (0 or less).
    """
    parsed = F.try_parse_json(reading)
    elements = F.try_variant_get(parsed, "$", "array<variant>")
    samples = F.when(reading.startswith("["), elements).otherwise(F.array(parsed))
    numbers = F.transform(
        F.filter(samples, lambda v: F.schema_of_variant(v).rlike("^(BIGINT|DECIMAL|DOUBLE)")),
        lambda v: F.try_variant_get(v, "$", "double"),
    )
    mean = F.try_divide(F.aggregate(numbers, F.lit(0.0), lambda a, b: a + b), F.size(numbers))
    rate = F.round(mean)
    return F.when(rate > 0, rate)


def signal_coincidence(checked: DataFrame, max_difference: int = 5) -> DataFrame:
    """Per device, hour and two heart-rate channels: how often both show the same rate.

    Two transducers whose rates differ by at most ``max_difference`` in most messages
    probably follow the same heart, or the mother's. Messages count where both rates
    are there.
    """
    parsed = M.parse_checked(checked.where(F.col("error").isNull()))
    rates = A.first_copies(
        parsed.select(
            *A.RECORD_KEY,
            "key",
            "timestamp",
            *[_heart_rate(J.last_field("component", c, READING_FIELD)).alias(c) for c in RATE_CODES],
        )
    )
    pairs = F.array(
        *[
            F.struct(
                F.lit(a).alias("channel_a"),
                F.lit(b).alias("channel_b"),
                (F.abs(F.col(a) - F.col(b)) <= max_difference).alias("same"),
            )
            for a, b in combinations(RATE_CODES, 2)
        ]
    )
    return (
        rates.select(
            decode_utf8(F.col("key")).alias("device"),
            F.date_trunc("hour", "timestamp").alias("hour"),
            F.inline(F.filter(pairs, lambda p: p["same"].isNotNull())),
        )
        .groupBy("device", "hour", "channel_a", "channel_b")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.col("same").cast("bigint")).alias("coincident"),
            F.avg(F.col("same").cast("double")).alias("share"),
        )
    )
