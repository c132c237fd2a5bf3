"""Message operators: decode, validate, parse, stamp, split into channel pairs.

All are narrow ``DataFrame -> DataFrame`` transforms (no shuffle) that keep any
extra columns, so they work on a Kafka stream, a file stream or a table alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocoline.config import CHANNEL_CODES, INPUT_TOPIC, READING_FIELD, SHARED_CODE, SHARED_FIELD
from tocoline.functions import jsontext as J
from tocoline.functions.text import decode_utf8

COORDINATES = ["topic", "partition", "offset"]
PAIR_COLUMNS = ["channel", "hr", "uterine", "kafka_start_time", "kafka_receive_time"]

_U = "_msg_usual"
_V = "_msg_variant"
_F = "_msg_fields"
_E = "_msg_elements"
_S = "_msg_start"


def wall_clock() -> Column:
    """The job's clock in epoch ms, read per row when evaluated.

    ``reflect`` is non-deterministic, so the optimizer never copies it: one value
    per row however many columns later read it.
    """
    return F.expr("CAST(reflect('java.lang.System', 'currentTimeMillis') AS BIGINT)")


def input_records(records: DataFrame, topic: str = INPUT_TOPIC) -> DataFrame:
    """Keep the records of one topic (pushed down to the scan for Parquet)."""
    return records.where(F.col("topic") == F.lit(topic))


def decode_values(records: DataFrame, value: str = "value") -> DataFrame:
    """Add ``value_text``: the value bytes as UTF-8 text, ill-formed bytes replaced."""
    return records.withColumn("value_text", decode_utf8(F.col(value)))


def _made_once(df: DataFrame, *parts: Column) -> DataFrame:
    # Columns from a one-row generator: a later filter on anything derived from them
    # cannot be pushed below it and make them again.
    return df.select("*", F.inline(F.array(F.struct(*parts))))


def check_messages(
    decoded: DataFrame, text: str = "value_text", fields: bool = True, usual: bool = True
) -> DataFrame:
    """Add ``error``: the first validation error of each message, NULL when accepted.

    Keeps internal parse columns for :func:`parse_checked`; use
    :func:`validate_messages` for a plain result. ``fields=False`` skips the
    field read that only parsing needs; ``usual=False`` makes it for every message, which
    parsing needs for other fields than ``hr`` and ``value``.
    """
    told = decoded.withColumn(_U, J.is_usual(F.col(text)) if usual else F.lit(False))
    checked = told.select("*", J.parsed_once(text, _U, (_V, _E, _S, _F), fields, usual))
    return checked.withColumn("error", J.validation_error(text, _U, _V, _E, _S))


def drop_internal(df: DataFrame) -> DataFrame:
    return df.drop(_U, _V, _F, _E, _S)


def validate_messages(decoded: DataFrame, text: str = "value_text") -> DataFrame:
    """Every record with its validation ``error`` (NULL when accepted)."""
    return drop_internal(check_messages(decoded, text, fields=False))


def enforce(checked: DataFrame, on_error: str = "fail") -> DataFrame:
    """Accepted messages of a checked frame.

    ``fail`` (the live job's default) stops the query at the first rejected
    record; ``quarantine`` drops rejected records here, and
    :func:`rejected` gives them to a quarantine sink.
    """
    accepted = F.col("error").isNull()
    if on_error == "fail":
        coords = F.concat_ws(
            "/", *[F.coalesce(F.col(c).cast("string"), F.lit("?")) for c in COORDINATES]
        )
        stop = F.raise_error(F.concat(F.lit("rejected message "), coords, F.lit(": "), F.col("error")))
        return checked.where(F.when(accepted, F.lit(True)).otherwise(stop.cast("boolean")))
    if on_error == "quarantine":
        return checked.where(accepted)
    raise ValueError(f"on_error must be 'fail' or 'quarantine', not {on_error!r}")


def rejected(checked: DataFrame) -> DataFrame:
    """Rejected records of a checked frame, for a quarantine table."""
    return drop_internal(checked.where(F.col("error").isNotNull()))


def start_time_text() -> Column:
    """JSON text of ``kafka_start_time`` of a checked frame (valid for accepted rows)."""
    return J.field_text(_F, _U, _V, "kafka_start_time", _S)


def parse_checked(accepted: DataFrame, fields: Sequence[str] | None = J.ELEMENT_FIELDS) -> DataFrame:
    """Add ``start_time``, ``incoming_receive_time`` and ``component`` to accepted rows.

    Components keep their code and the ``fields`` named; with None they are left out.
    """
    timed = accepted.withColumn("start_time", start_time_text()).withColumn(
        "incoming_receive_time", J.field_text(_F, _U, _V, "kafka_receive_time")
    )
    if fields is not None:
        timed = _made_once(timed, J.components(_F, _U, _V, _E, fields).alias("component"))
    return drop_internal(timed)


def parse_messages(
    decoded: DataFrame,
    text: str = "value_text",
    on_error: str = "quarantine",
    fields: Sequence[str] | None = J.ELEMENT_FIELDS,
) -> DataFrame:
    """Accepted messages with start time and ordered components as JSON text."""
    usual = set(fields or ()) <= set(J.ELEMENT_FIELDS)
    return parse_checked(enforce(check_messages(decoded, text, usual=usual), on_error), fields)


def stamp_received(parsed: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add ``kafka_receive_time``, the job's clock once per message.

    Any receive time sent inside the message is ignored (it stays visible as
    ``incoming_receive_time``). Every pair of the message shares this stamp.
    """
    return parsed.withColumn("kafka_receive_time", clock if clock is not None else wall_clock())


def explode_components(parsed: DataFrame) -> DataFrame:
    """One row per component element with its 0-based position in message order."""
    return parsed.select(
        "*", F.posexplode(F.col("component")).alias("pos", "element")
    ).select(
        *[c for c in parsed.columns],
        "pos",
        F.col("element.code").alias("code"),
        F.col("element.hr").alias("hr"),
        F.col("element.value").alias("value"),
    )


def select_reading(parsed: DataFrame, channel: str = "fhr1", field: str = READING_FIELD) -> DataFrame:
    """Add ``channel`` and ``hr``: the reading of the last component with that code."""
    return parsed.withColumn("channel", F.lit(channel)).withColumn(
        "hr", J.last_field("component", channel, field)
    )


def select_shared_reading(
    parsed: DataFrame, code: str = SHARED_CODE, field: str = SHARED_FIELD
) -> DataFrame:
    """Add ``uterine``: the shared reading of the last ``utrine`` component."""
    return parsed.withColumn("uterine", J.last_field("component", code, field))


def candidates(parsed: DataFrame, channels: Sequence[str] = CHANNEL_CODES) -> DataFrame:
    """Every (message, channel) candidate with both readings, found or not."""
    cands = F.transform(
        F.array(*[F.lit(c) for c in channels]),
        lambda ch: F.struct(
            ch.alias("channel"),
            J.last_field(F.col("component"), ch, READING_FIELD).alias("hr"),
        ),
    )
    return select_shared_reading(parsed).select("*", F.inline(cands))


def filter_complete(cands: DataFrame) -> DataFrame:
    """Keep candidates whose own and shared readings were both found (text ``null`` counts)."""
    return cands.where(F.col("hr").isNotNull() & F.col("uterine").isNotNull())


def split_channels(
    stamped: DataFrame,
    channels: Sequence[str] = CHANNEL_CODES,
    reading_fields: Sequence[str] | None = None,
    shared_code: str = SHARED_CODE,
    shared_field: str = SHARED_FIELD,
) -> DataFrame:
    """Offer each message to every channel at once: zero to ``len(channels)`` pairs.

    One generator over the channel list, in the same stage as the scan: the
    shared reading is found once per message, a channel without its reading
    drops only its own pair and a message without the shared reading gives none.
    Adds ``channel``, ``hr`` and ``uterine``; ``start_time`` is carried as
    ``kafka_start_time``.
    """
    fields = list(reading_fields) if reading_fields is not None else [READING_FIELD] * len(channels)
    comp = F.col("component")
    uterine = J.last_field(comp, shared_code, shared_field)
    pairs = F.array(
        *[
            F.struct(F.lit(ch).alias("channel"), J.last_field(comp, ch, fld).alias("hr"))
            for ch, fld in zip(channels, fields)
        ]
    )
    complete = F.when(F.col("uterine").isNotNull(), F.filter(pairs, lambda p: p["hr"].isNotNull()))
    with_shared = stamped.withColumn("uterine", uterine).withColumn(
        "kafka_start_time", F.col("start_time")
    )
    return with_shared.select("*", F.inline(complete))


def build_requests(pairs: DataFrame) -> DataFrame:
    """Add ``payload``: the request text the prediction services expect.

    ``[<hr>, <uterine>, kafkaStartTime : <start>, kafkaEndTime : <receive>]`` —
    the label ``kafkaEndTime`` holds the receive stamp and the text is not JSON;
    both are kept because the services read it that way.
    """
    payload = F.concat(
        F.lit("["),
        F.col("hr"),
        F.lit(", "),
        F.col("uterine"),
        F.lit(", kafkaStartTime : "),
        F.col("kafka_start_time"),
        F.lit(", kafkaEndTime : "),
        F.col("kafka_receive_time").cast("string"),
        F.lit("]"),
    )
    return pairs.withColumn("payload", payload)


def requests_from_records(
    records: DataFrame,
    topic: str = INPUT_TOPIC,
    on_error: str = "fail",
    clock: Column | None = None,
    channels: Sequence[str] = CHANNEL_CODES,
) -> DataFrame:
    """Records to scoring requests: filter topic, decode, validate, parse, stamp, split, render."""
    decoded = decode_values(input_records(records, topic))
    parsed = parse_messages(decoded, on_error=on_error)
    return build_requests(split_channels(stamp_received(parsed, clock), channels))
