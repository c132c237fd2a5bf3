"""One message history per device from the live topic and late uploads, and what it shows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocoline.config import CHANNEL_CODES, SHARED_CODE, SHARED_FIELD
from tocoline.functions import jsontext as J
from tocoline.functions.text import decode_utf8
from tocoline.operators import landed as L
from tocoline.operators import messages as M

# Milliseconds from 1970 to the last time that a timestamp can hold, about 290,000 years on.
LATEST_MS = 2**63 // 1000 - 60_000
READINGS = [*CHANNEL_CODES, "uterine"]
_OUTER_SPACE = "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$"


def integer_ms(start_time: Column) -> Column:
    """A start time's JSON text as a number, NULL unless it is an integer within 64 bits."""
    return F.when(start_time.rlike("^-?[0-9]+$"), start_time.try_cast("bigint"))


def with_readings(checked: DataFrame) -> DataFrame:
    """Add each channel's and the uterine reading, ``start_time`` and ``start_ms`` to checked messages."""
    parsed = M.parse_checked(checked)
    component = F.col("component")
    readings = {c: J.last_field(component, c, "hr") for c in CHANNEL_CODES}
    readings["uterine"] = J.last_field(component, SHARED_CODE, SHARED_FIELD)
    return parsed.withColumns(readings).withColumn("start_ms", integer_ms(F.col("start_time"))).drop("component")


def folder_device(file_name: Column) -> Column:
    """The last folder of an uploaded file's path, NULL without one."""
    return F.nullif(F.regexp_extract(file_name, "([^/]+)/+[^/]*$", 1), F.lit(""))


def all_messages(records: DataFrame, lines: DataFrame, path: str) -> DataFrame:
    """Check and parse topic records and uploaded lines once, and write them to ``path``.

    Accepted messages have ``device``, ``message``, their readings and where they came from.
    Rejected ones keep their bytes (as ``value``) and ``error``, in a folder of their own,
    ``rejected=true``.
    """
    topic = with_readings(M.check_messages(M.decode_values(M.input_records(records)))).select(
        decode_utf8(F.col("key")).alias("device"),
        F.regexp_replace("value_text", _OUTER_SPACE, "").alias("message"),
        "partition", "offset", F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("long").alias("line_number"),
        F.when(F.col("error").isNotNull(), F.col("value")).alias("value"), "error", "start_time", "start_ms", *READINGS,
    )
    uploaded = with_readings(L.check_lines(lines)).select(
        folder_device(F.col("file_name")).alias("device"), F.col("text").alias("message"),
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"), "file_name", "line_number",
        F.when(F.col("error").isNotNull(), F.col("line").cast("binary")).alias("value"),
        "error", "start_time", "start_ms", *READINGS,
    )
    messages = topic.unionByName(uploaded).withColumn("rejected", F.col("error").isNotNull())
    messages.write.partitionBy("rejected").parquet(path)
    return records.sparkSession.read.parquet(path).where("not rejected")


def device_history(messages: DataFrame) -> DataFrame:
    """One row per distinct (device, message) of :func:`all_messages`.

    Counts the topic records and uploaded lines that brought it, copies once, and names the
    first line. Resent messages and repeated uploads change nothing else.
    """
    source = ["partition", "offset", "file_name", "line_number"]
    once = messages.dropDuplicates(source)
    parsed = [F.first(c).alias(c) for c in ("start_time", "start_ms", *READINGS)]
    return once.groupBy("device", "message").agg(
        *parsed,
        F.count("offset").alias("topic_records"),
        F.count("line_number").alias("uploaded_lines"),
        F.min(F.when(F.col("file_name").isNotNull(), F.struct("file_name", "line_number"))).alias("first_line"),
    )


def samples(reading: Column) -> Column:
    """The JSON numbers of a reading's text: itself, or the elements of an array."""
    view = F.try_parse_json(reading)
    elements = F.coalesce(F.try_variant_get(view, "$", "array<variant>"), F.array(view))
    number = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
    numbers = F.filter(elements, lambda v: F.coalesce(F.schema_of_variant(v).rlike(number), F.lit(False)))
    return F.transform(numbers, lambda v: F.try_variant_get(v, "$", "double"))


def message_samples(history: DataFrame) -> DataFrame:
    """Per message and channel with samples: ``device``, ``channel``, ``minute`` and ``samples``.

    Messages without a start time that a timestamp can hold are left out.
    """
    readings = F.array(
        *[F.struct(F.lit(c).alias("channel"), F.col(c).alias("reading")) for c in CHANNEL_CODES],
        F.struct(F.lit(SHARED_CODE).alias("channel"), F.col("uterine").alias("reading")),
    )
    timed = history.where(F.abs(F.col("start_ms").cast("decimal(19,0)")) <= LATEST_MS)
    found = timed.select(
        "device",
        F.floor(F.col("start_ms") / F.lit(60_000)).cast("long").alias("minute"),
        F.inline(F.filter(readings, lambda r: r["reading"].isNotNull())),
    )
    # a one-row generator, so that the filter doesn't parse the reading again
    sampled = found.select("device", "channel", "minute", F.inline(F.array(F.struct(samples(F.col("reading")).alias("samples")))))
    return sampled.where(F.size("samples") > 0)


def minute_time(minute: Column) -> Column:
    """The timestamp of a number of minutes since 1970."""
    return F.timestamp_seconds(minute * 60)


def minute_trends(sampled: DataFrame) -> DataFrame:
    """Range and mean of all samples per device, channel and minute of device time.

    Samples are summed up in each message first, so an array costs no more rows than a number.
    """
    total = F.aggregate("samples", F.lit(0.0), lambda a, x: a + x)
    per_message = sampled.select(
        "device", "channel", "minute", F.size("samples").cast("long").alias("n"),
        F.array_min("samples").alias("low"), F.array_max("samples").alias("high"), total.alias("total"),
    )
    trends = per_message.groupBy("device", "channel", "minute").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("n").alias("samples"), F.min("low").alias("min_value"),
        F.max("high").alias("max_value"), (F.sum("total") / F.sum("n")).alias("mean_value"),
    )
    return trends.withColumn("minute", minute_time(F.col("minute")))


def contraction_responses(sampled: DataFrame, min_pressure: float = 30, baseline_minutes: int = 10) -> DataFrame:
    """How far each heart rate fell during a device's contractions.

    A contraction is a maximal run of minutes with a uterine sample of at least
    ``min_pressure``. Per contraction and channel: its first minute, its length, the greatest
    pressure, the mean rate in the ``baseline_minutes`` before and the least rate during it.
    Samples are reduced to minutes first. Each minute of heart rate then meets the
    contractions it lies in or before: one at most, and as many as begin within the baseline.
    """
    known = sampled.where(F.col("device").isNotNull())
    pressure = known.where(F.col("channel") == SHARED_CODE).groupBy("device", "minute").agg(
        F.max(F.array_max("samples")).alias("peak")
    )
    strong = pressure.where(F.col("peak") >= min_pressure)
    # minutes in a row keep the same distance to their rank
    rank = F.row_number().over(Window.partitionBy("device").orderBy("minute"))
    contractions = (
        strong.withColumn("run", F.col("minute") - rank)
        .groupBy("device", "run")
        .agg(F.min("minute").alias("start"), F.count(F.lit(1)).alias("minutes"), F.max("peak").alias("peak"))
        .drop("run")
    )
    rates = known.where(F.col("channel") != SHARED_CODE).withColumn("samples", F.filter("samples", lambda x: x > 0))
    total = F.aggregate("samples", F.lit(0.0), lambda a, x: a + x)
    per_minute = rates.where(F.size("samples") > 0).groupBy("device", "channel", "minute").agg(
        F.sum(total).alias("total"), F.sum(F.size("samples")).alias("n"), F.min(F.array_min("samples")).alias("low")
    )
    covered = contractions.withColumn(
        "minute", F.explode(F.sequence(F.col("start") - baseline_minutes, F.col("start") + F.col("minutes") - 1))
    )
    before = F.col("minute") < F.col("start")
    return (
        covered.join(per_minute, ["device", "minute"])
        .groupBy("device", "start", "channel", "minutes", "peak")
        .agg(
            (F.sum(F.when(before, F.col("total"))) / F.sum(F.when(before, F.col("n")))).alias("baseline"),
            F.min(F.when(~before, F.col("low"))).alias("lowest"),
        )
        .where(F.col("baseline").isNotNull() & F.col("lowest").isNotNull())
        .select("device", minute_time(F.col("start")).alias("start_minute"), "channel", "minutes", "peak", "baseline", "lowest")
    )


def nearest_uterine_pairs(records: DataFrame, max_distance_ms: int = 60_000) -> DataFrame:
    """Pairs for records without a uterine reading, with the device's nearest one in time.

    ``records`` are distinct accepted records with ``key``, coordinates, ``start_time``,
    ``start_ms`` and readings. A donor is offered to its own block of ``max_distance_ms`` and
    to both beside it, so each block is searched by itself: one sort for the last donor
    before a record, one for the first after it. Ties go to the earlier donor, then to the
    greatest partition and offset.
    """
    width = max(int(max_distance_ms), 1)
    timed = records.where(F.col("key").isNotNull() & F.col("start_ms").isNotNull())
    timed = timed.withColumn("block", F.expr(f"start_ms div {width}"))
    gives = F.col("uterine").isNotNull()
    donor = F.when(gives, F.struct("start_ms", "partition", "offset", "uterine")).alias("donor")
    later = F.when(
        gives,
        F.struct(
            F.col("start_ms"), (-F.col("partition")).alias("p"), (-F.col("offset")).alias("o"), F.col("partition"),
            F.col("offset"), F.col("uterine"),
        ),
    ).alias("later")
    blocks = F.when(gives, F.array(*[F.col("block") + i for i in (-1, 0, 1)])).otherwise(F.array("block"))
    columns = ["key", "topic", "partition", "offset", "start_time", "start_ms", *CHANNEL_CODES]
    offered = timed.select(*columns, donor, later, F.explode(blocks).alias("block"))

    up_to_here = (Window.unboundedPreceding, Window.currentRow)
    rising = Window.partitionBy("key", "block").orderBy("start_ms").rangeBetween(*up_to_here)
    falling = Window.partitionBy("key", "block").orderBy(F.desc("start_ms")).rangeBetween(*up_to_here)
    near = offered.withColumns({"before": F.max("donor").over(rising), "after": F.min("later").over(falling)})

    since = F.try_subtract("start_ms", F.col("before.start_ms"))
    until = F.try_subtract(F.col("after.start_ms"), F.col("start_ms"))
    fields = ("partition", "offset", "uterine")
    earlier = F.struct(since.alias("distance_ms"), F.lit(0).alias("side"), *[F.col(f"before.{f}").alias(f) for f in fields])
    following = F.struct(until.alias("distance_ms"), F.lit(1).alias("side"), *[F.col(f"after.{f}").alias(f) for f in fields])
    sides = F.filter(F.array(earlier, following), lambda s: s["distance_ms"] <= max_distance_ms)
    found = near.where(F.col("donor").isNull()).withColumn("nearest", F.array_min(sides))
    channels = F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("hr")) for c in CHANNEL_CODES])
    pairs = F.filter(channels, lambda c: c["hr"].isNotNull())
    return found.where(F.col("nearest").isNotNull()).select(
        "topic", "partition", "offset", F.inline(pairs), F.col("nearest.uterine").alias("uterine"),
        F.col("start_time").alias("kafka_start_time"), F.col("nearest.partition").alias("donor_partition"),
        F.col("nearest.offset").alias("donor_offset"), F.col("nearest.distance_ms").alias("distance_ms"),
    )
