"""How far each day's scores and readings moved from those of earlier days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocoline.functions import jsontext as J
from tocoline.operators import archive as A
from tocoline.operators import messages as M
from tocoline.operators import replies as P

_SERIES = ["channel", "measure"]


def _number(text: str) -> Column:
    return F.when(J.json_kind(F.col(text)).isin("integer", "decimal"), F.col(text).try_cast("double"))


def daily_values(checked: DataFrame, replies: DataFrame) -> DataFrame:
    """``channel``, ``measure``, ``day`` and ``x`` for the plain numbers of all pairs.

    ``measure`` is ``hr``, ``uterine`` or ``score``, the last from the pair's latest usable
    answer. Copies of a record count once.
    """
    pairs = M.split_channels(M.parse_checked(M.enforce(checked, "quarantine"))).select(
        *A.RECORD_KEY, "channel", F.to_date("timestamp").alias("day"),
        _number("hr").alias("hr"), _number("uterine").alias("uterine"),
    )
    score = P.integer_score(F.col(P.BODY_VARIANT))
    answers = P.accepted_replies(replies).select(
        *P.REQUEST_KEY, "answered_ms", "reply_id", F.when(score.between(0, 99), score.cast("double")).alias("score")
    )
    latest = F.max_by("score", F.struct("answered_ms", "reply_id")).alias("score")
    scored = A.first_copies(pairs, "channel").join(answers.groupBy(*P.REQUEST_KEY).agg(latest).hint("merge"), P.REQUEST_KEY, "left")
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("x")) for m in ("hr", "uterine", "score")])
    return scored.select("channel", "day", F.inline(measures)).where(F.col("x").isNotNull())


def _bin(x: Column) -> Column:
    """A bin for ``x``, greater for greater numbers: about 1/64 of their size, at most 91,000 in all."""
    return F.signum(x) * F.floor(F.log1p(F.abs(x)) * 64)


def shift_by_day(values: DataFrame) -> DataFrame:
    """Per series and day: its values against those of all earlier days.

    ``shift`` is the greatest difference between the two cumulative distributions (the
    Kolmogorov-Smirnov statistic), exactly. Equal numbers are counted first, so what is
    compared grows with distinct numbers and days. Numbers are sorted within bins only, and
    the bins' counts added up. A series' first day has nothing before it and gives no row.
    """
    counts = values.groupBy(*_SERIES, "day", "x").agg(F.count(F.lit(1)).alias("n"))
    days = counts.groupBy(*_SERIES).agg(F.collect_set("day").alias("days"))
    # a number counts for its own day, and as an earlier one for each day after it
    later = F.expr("""transform(filter(days, d -> d >= day), d -> struct(
        d AS day, IF(d = day, n, 0L) AS here, IF(d = day, 0L, n) AS earlier))""")
    spread = counts.join(F.broadcast(days), _SERIES).select(*_SERIES, "x", F.inline(later))
    group = [*_SERIES, "day"]
    sides = ("here", "earlier")
    numbers = spread.groupBy(*group, "x").agg(*[F.sum(s).alias(s) for s in sides]).withColumn("bin", _bin(F.col("x")))

    whole = Window.partitionBy(*group)
    before = whole.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*group, "bin").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    bins = numbers.groupBy(*group, "bin").agg(
        *[F.sum(s).alias(s) for s in sides],
        *[F.sum(F.when(F.col(s) > 0, F.col("x") * F.col(s))).alias(f"{s}_sum") for s in sides],
    )
    totals = bins.select(
        *group, "bin",
        *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in sides],
        *[F.sum(s).over(whole).alias(f"{s}_values") for s in sides],
        *[F.sum(f"{s}_sum").over(whole).alias(f"{s}_sum") for s in sides],
    ).where(F.col("earlier_values") > 0)
    running = numbers.select(*group, "bin", *[F.sum(s).over(inside).alias(s) for s in sides])
    here, earlier = [(F.col(f"{s}_before") + F.col(s)) / F.col(f"{s}_values") for s in sides]
    found = [f"{s}_{what}" for s in sides for what in ("values", "sum")]
    return (
        running.join(totals, [*group, "bin"])
        .groupBy(*group)
        .agg(F.max(F.abs(here - earlier)).alias("shift"), *[F.max(c).alias(c) for c in found])
        .select(
            *group,
            F.col("here_values").alias("day_values"),
            "earlier_values",
            (F.col("here_sum") / F.col("here_values")).alias("day_mean"),
            (F.col("earlier_sum") / F.col("earlier_values")).alias("earlier_mean"),
            "shift",
        )
    )


def daily_drift(checked: DataFrame, replies: DataFrame) -> DataFrame:
    """:func:`shift_by_day` of the readings and scores of all pairs."""
    return shift_by_day(daily_values(checked, replies))
