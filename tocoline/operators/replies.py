"""Prediction answers: acceptance, time stamps, result lines and the chosen answer.

An answer is usable when the HTTP status is 2xx and the body starts with one JSON
object. The job stamps it with its arrival clock under the channel's stamp key
(replacing the key in place when the service already sent it) and logs
``<LABEL> response data: <stamped answer>``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocoline.config import ChannelRoute
from tocoline.functions import jsontext as J
from tocoline.operators import routes as R

REQUEST_KEY = ["topic", "partition", "offset", "channel"]
BODY_VARIANT = "_body_variant"


def with_body_variant(replies: DataFrame, body: str = "body") -> DataFrame:
    """Add the strict VARIANT parse of the body, once per row.

    Produced by a one-row generator so that filters on acceptance are not pushed
    below it and the body is not parsed again for stamping.
    """
    if BODY_VARIANT in replies.columns:
        return replies
    parsed = F.struct(F.try_parse_json(F.col(body)).alias(BODY_VARIANT))
    return replies.select("*", F.inline(F.array(parsed)))


def is_object_text(text: Column, variant: Column | None = None) -> Column:
    """True when the text starts with one JSON object after optional white space."""
    parsed = variant if variant is not None else F.try_parse_json(text)
    return F.coalesce(parsed.isNotNull() & text.rlike("^[ \\t\\r\\n]*[{]"), F.lit(False))


def is_success(status: Column) -> Column:
    return F.coalesce(status.between(200, 299), F.lit(False))


def failure_reason(status: Column, body: Column, variant: Column | None = None) -> Column:
    """Why an answer would stop the job, or NULL when it is usable."""
    return (
        F.when(status.isNull(), "no_answer")
        .when(~is_success(status), "http_error")
        .when(~is_object_text(body, variant), "not_an_object")
    )


def with_failure_reason(replies: DataFrame, status: str = "status", body: str = "body") -> DataFrame:
    """Add ``reason`` (NULL for usable answers); keeps the parsed body for later steps."""
    viewed = with_body_variant(replies, body)
    return viewed.withColumn(
        "reason", failure_reason(F.col(status), F.col(body), F.col(BODY_VARIANT))
    )


def with_acceptance(replies: DataFrame, status: str = "status", body: str = "body") -> DataFrame:
    """Add ``accepted``: the answer is a 2xx JSON object the job can stamp."""
    return with_failure_reason(replies, status, body).withColumn(
        "accepted", F.col("reason").isNull()
    ).drop("reason", BODY_VARIANT)


def accepted_replies(replies: DataFrame, status: str = "status", body: str = "body") -> DataFrame:
    """Usable answers; the parsed body stays attached for stamping."""
    return with_failure_reason(replies, status, body).where(F.col("reason").isNull()).drop("reason")


_STAMP_KEY = "_stamp_key"
_STAMP_TEXT = "_stamp_text"


def _stamped_sql(body: str) -> str:
    """SQL for the answer re-rendered with ``_stamp_key`` set to ``_stamp_text``."""
    entries = J.distinct_entries_sql(f"map_entries(from_json({body}, 'map<string,string>'))")
    var_map = f"try_variant_get({BODY_VARIANT}, '$', 'map<string,variant>')"
    value = J.leaf_text_sql("rkv.value", f"element_at({var_map}, rkv.key)")
    key = J.key_json_sql("rkv.key")
    rendered = (
        f"transform({entries}, rkv -> concat({key}, ':', "
        f"IF(rkv.key = {_STAMP_KEY}, {_STAMP_TEXT}, {value})))"
    )
    appended = f"array_append({rendered}, concat({J.key_json_sql(_STAMP_KEY)}, ':', {_STAMP_TEXT}))"
    present = f"exists({entries}, rkv -> rkv.key = {_STAMP_KEY})"
    return f"concat('{{', array_join(IF({present}, {rendered}, {appended}), ','), '}}')"


def stamp_responses(
    replies: DataFrame,
    routes: Sequence[ChannelRoute],
    body: str = "body",
    answered: str = "answered_ms",
) -> DataFrame:
    """Accepted answers with ``response`` (stamped) and ``prediction_received_time``.

    The answer is re-rendered compactly with the channel's stamp key set to the
    arrival clock: keys keep document order (a repeated key keeps its first
    position and last value, also inside object values one level down), the stamp
    replaces an existing key in place, otherwise it is appended. Values keep their
    JSON text (integers as written, decimals as Java doubles, strings re-escaped).
    """
    key = R.stamp_key_of(routes, F.col("channel"))
    return (
        accepted_replies(replies, body=body)
        .withColumn(_STAMP_KEY, key)
        .withColumn(_STAMP_TEXT, F.coalesce(F.col(answered).cast("string"), F.lit("null")))
        .withColumn("prediction_received_time", F.col(answered))
        .withColumn("response", F.expr(_stamped_sql(body)))
        .drop(BODY_VARIANT, _STAMP_KEY, _STAMP_TEXT)
    )


def with_outcome(posts: DataFrame, routes: Sequence[ChannelRoute]) -> DataFrame:
    """Add ``outcome`` (``answered`` or why the answer is unusable) and ``response``.

    ``response`` is the stamped answer as in :func:`stamp_responses`, NULL unless
    answered. Unlike there, every row stays.
    """
    reason = F.col("reason")
    return (
        with_failure_reason(posts)
        .withColumn(_STAMP_KEY, R.stamp_key_of(routes, F.col("channel")))
        .withColumn(_STAMP_TEXT, F.coalesce(F.col("answered_ms").cast("string"), F.lit("null")))
        .withColumn("outcome", F.coalesce(reason, F.lit("answered")))
        .withColumn("response", F.when(reason.isNull(), F.expr(_stamped_sql("body"))))
        .drop(BODY_VARIANT, _STAMP_KEY, _STAMP_TEXT, "reason")
    )


def first_replies(replies: DataFrame) -> DataFrame:
    """Per request key, the reply sent first (ties to the smallest reply_id)."""
    first = F.min_by(F.struct("reply_id", "status", "body", "answered_ms"), F.struct("sent_ms", "reply_id"))
    return replies.groupBy(*REQUEST_KEY).agg(first.alias("first")).select(*REQUEST_KEY, "first.*")


def stopping_points(outcomes: DataFrame) -> DataFrame:
    """Per partition with an unusable answer, the first record that has one, and why.

    ``outcomes`` has the request key and ``outcome``. Of a record's channels the first by
    name is reported. One merged aggregation: as many rows as partitions.
    """
    first = F.min(F.struct("offset", "channel", "outcome")).alias("first")
    failed = outcomes.where(F.col("outcome") != "answered")
    return failed.groupBy("topic", "partition").agg(first).select("topic", "partition", "first.*")


def until_failure(outcomes: DataFrame, stops: DataFrame) -> DataFrame:
    """The rows of each partition up to and with its stopping record; all if it has none."""
    last = stops.select("topic", "partition", F.col("offset").alias("_last"))
    joined = outcomes.join(last, ["topic", "partition"], "left")
    return joined.where(F.col("_last").isNull() | (F.col("offset") <= F.col("_last"))).drop("_last")


def log_results(stamped: DataFrame, routes: Sequence[ChannelRoute]) -> DataFrame:
    """Add ``line``: the channel's log label, `` response data: `` and the stamped answer."""
    label = R.log_label_of(routes, F.col("channel"))
    return stamped.withColumn("line", F.concat(label, F.lit(" response data: "), F.col("response")))


def stamp_key_conflicts(replies: DataFrame, routes: Sequence[ChannelRoute]) -> DataFrame:
    """Accepted answers that already hold their channel's stamp key, with the value it had."""
    key = R.stamp_key_of(routes, F.col("channel"))
    raw = f"element_at(filter(map_entries(from_json(body, 'map<string,string>')), ckv -> ckv.key = {_STAMP_KEY}), -1).value"
    leaf = f"try_element_at(try_variant_get({BODY_VARIANT}, '$', 'map<string,variant>'), {_STAMP_KEY})"
    previous = F.expr(
        f"CASE WHEN {leaf} IS NULL THEN CAST(NULL AS STRING) ELSE {J.leaf_text_sql(raw, leaf)} END"
    )
    return (
        accepted_replies(replies)
        .withColumn(_STAMP_KEY, key)
        .withColumn("previous", previous)
        .where(F.col("previous").isNotNull())
        .withColumn("stamped", F.col("answered_ms"))
        .drop(BODY_VARIANT, _STAMP_KEY)
    )


def integer_score(variant: Column, field: str = "score") -> Column:
    """Top-level integer ``score`` of a parsed answer (last if repeated), else NULL."""
    leaf = F.try_variant_get(variant, f"$.{field}", "variant")
    is_int = F.schema_of_variant(leaf).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    return F.when(is_int, F.try_variant_get(leaf, "$", "bigint"))


def chosen_answers(stamped: DataFrame) -> DataFrame:
    """Per request key, the accepted answer with greatest answered_ms, then reply_id.

    One aggregation keyed by (topic, partition, offset, channel); ``max_by`` is
    merged map-side, so a request answered many times costs no more than once.
    """
    order = F.struct(F.col("answered_ms"), F.col("reply_id"))
    best = F.max_by(
        F.struct("reply_id", "answered_ms", "response", "prediction_received_time", "body"), order
    )
    return (
        stamped.groupBy(*REQUEST_KEY)
        .agg(best.alias("best"))
        .select(*REQUEST_KEY, "best.*")
    )


def reply_summary(replies: DataFrame) -> DataFrame:
    """Per request key: attempts, whether one was usable, and the last attempt.

    The last attempt is the one sent last (greatest sent_ms, then reply_id).
    """
    last = F.max_by(F.struct("status", "sent_ms"), F.struct("sent_ms", "reply_id"))
    return (
        with_acceptance(replies)
        .groupBy(*REQUEST_KEY)
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max(F.col("accepted").cast("int")).alias("any_accepted"),
            last.alias("last"),
        )
        .select(
            *REQUEST_KEY,
            "attempts",
            (F.col("any_accepted") == 1).alias("answered"),
            F.col("last.status").alias("last_status"),
            F.col("last.sent_ms").alias("last_sent_ms"),
        )
    )


def retry_outcomes(replies: DataFrame) -> DataFrame:
    """Per channel: requests that saw a failed attempt, and whether and how they recovered.

    Per request key (a map-side merged aggregation): the first usable answer
    (earliest sent) and the first failure. The failed attempts alone, a small
    share of all replies, are then joined to that per-key row (already
    partitioned by key) to count those sent before the usable answer; nothing is
    gathered per key. Per channel: requests with a failure, recovered ones, the
    mean number of attempts up to the usable one, and the mean time from the
    first failure being sent to the usable answer arriving.
    """
    tried = with_acceptance(replies)
    first_ok = F.min_by(
        F.struct("sent_ms", "answered_ms"), F.when(F.col("accepted"), F.struct("sent_ms", "reply_id"))
    )
    per_key = (
        tried.groupBy(*REQUEST_KEY)
        .agg(
            first_ok.alias("ok"),
            F.min(F.when(~F.col("accepted"), F.col("sent_ms"))).alias("first_failure"),
        )
        .where(F.col("first_failure").isNotNull())
    )
    failed = tried.where(~F.col("accepted")).select(*REQUEST_KEY, F.col("sent_ms").alias("failed_sent"))
    before = (
        per_key.join(failed, REQUEST_KEY)
        .groupBy(*REQUEST_KEY)
        .agg(F.sum((F.col("failed_sent") < F.col("ok.sent_ms")).cast("bigint")).alias("failed_before"))
    )
    keyed = per_key.join(before, REQUEST_KEY).select(
        "channel",
        F.col("ok.sent_ms").isNotNull().alias("recovered"),
        F.when(F.col("ok.sent_ms").isNotNull(), F.col("failed_before") + 1).alias("attempts_to_answer"),
        F.when(
            F.col("ok.sent_ms") > F.col("first_failure"), F.col("ok.answered_ms") - F.col("first_failure")
        ).alias("recovery_ms"),
    )
    return keyed.groupBy("channel").agg(
        F.count(F.lit(1)).alias("requests_with_failure"),
        F.sum(F.col("recovered").cast("bigint")).alias("recovered"),
        F.sum((~F.col("recovered")).cast("bigint")).alias("never_recovered"),
        F.avg("attempts_to_answer").alias("mean_attempts_to_answer"),
        F.avg("recovery_ms").alias("mean_recovery_ms"),
    )


def posts_per_minute(replies: DataFrame) -> DataFrame:
    """Per minute of sending and channel: posts, usable answers and mean latency.

    Every attempt counts. The latency is that of all posts that got an answer, usable
    or not.
    """
    return (
        with_acceptance(replies)
        .select(
            F.date_trunc("minute", F.timestamp_millis("sent_ms")).alias("minute"),
            "channel",
            F.col("accepted").cast("bigint").alias("accepted"),
            (F.col("answered_ms") - F.col("sent_ms")).alias("latency_ms"),
        )
        .groupBy("minute", "channel")
        .agg(
            F.count(F.lit(1)).alias("posted"),
            F.sum("accepted").alias("answered"),
            F.avg("latency_ms").alias("mean_latency_ms"),
        )
    )


def classify_posts(replies: DataFrame, stamps: DataFrame) -> DataFrame:
    """Each post as ``first``, ``retry``, ``repost`` or ``unknown`` by its receive stamp.

    A record keeps its stamp while it is retried; one that a restarted job reads again
    gets a new stamp, and its posts score it twice. ``stamps`` has the ``received_ms`` of
    posts by ``reply_id``; without the stamps of a post and all earlier ones of its
    request, only a repeated stamp can tell (``unknown``).
    """
    posts = replies.select("reply_id", *REQUEST_KEY, "sent_ms").join(
        stamps.select("reply_id", "received_ms"), "reply_id", "left"
    )
    order = Window.partitionBy(*REQUEST_KEY).orderBy("sent_ms", "reply_id")
    same_stamp = Window.partitionBy(*REQUEST_KEY, "received_ms").orderBy("sent_ms", "reply_id")
    without_stamp = F.count_if(F.col("received_ms").isNull())
    numbered = (
        posts.withColumn("attempt", F.row_number().over(order).cast("bigint"))
        .withColumn("unknown", without_stamp.over(order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("with_stamp", F.row_number().over(same_stamp))
    )
    kind = (
        F.when(F.col("attempt") == 1, "first")
        .when(F.col("received_ms").isNotNull() & (F.col("with_stamp") > 1), "retry")
        .when(F.col("unknown") > 0, "unknown")
        .otherwise("repost")
    )
    return numbered.select("reply_id", *REQUEST_KEY, "attempt", "received_ms", kind.alias("kind"))
