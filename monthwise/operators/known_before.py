"""The last features known before a decision, for training without hindsight.

A transaction counts for a decision if it is dated before the decision's day
and, where it came late, was delivered before the decision. So each row is known
from one instant on, and every decision after it knows it. Rows and decisions are put
in order of time: per client to find the latest known day, and per client and day to
find what was known of each day of its trailing month. Work grows with rows and
decisions, never with their product, however many a single client has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.dates import frame_start_exclusive
from monthwise.functions.transactions import AMOUNT, CLIENT, EVENT_TIME, EVENT_TYPE
from monthwise.operators.rolling import FEATURE_COLUMNS, N_AMOUNT, N_ROWS, N_TYPED, PARTIALS, SUM, finish_features


def features_known_before(decisions: DataFrame, rows: DataFrame, decided_at: str = "decided_at", known_at: str = "known_at") -> DataFrame:
    """Add to each decision its client's trailing-month features as known then.

    ``rows`` are normalized transactions with ``known_at``, when a row arrived;
    null means by the end of its day. ``feature_day`` is the latest day with a
    known row, however old, and the features are those of its trailing month.
    All are null without a known row or a time of decision. Every row of
    ``decisions`` stays, repeated ones too.
    """
    instant = decisions.schema[decided_at].dataType
    asked = decisions.select(F.col(CLIENT), F.col(decided_at).alias("_at")).where(f"{CLIENT} is not null and _at is not null").distinct()

    # From its instant on, a row is dated before the day and delivered before the time of a decision.
    next_day = F.date_add(EVENT_TIME, 1).cast(instant)
    delivered = F.col(known_at).cast(instant) + F.expr("interval 1 microsecond")
    known = rows.where(F.col(CLIENT).isNotNull()).groupBy(CLIENT, EVENT_TIME, F.greatest(next_day, delivered).alias("_at")).agg(
        F.sum(AMOUNT).alias(SUM), F.count(AMOUNT).alias(N_AMOUNT), F.count(EVENT_TYPE).alias(N_TYPED), F.count(F.lit(1)).alias(N_ROWS)
    )

    # A window in order of time takes in all rows of the same instant.
    by_client = Window.partitionBy(CLIENT).orderBy("_at")
    instants = known.groupBy(CLIENT, "_at").agg(F.max(EVENT_TIME).alias("_day")).unionByName(asked.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    latest = instants.withColumn("feature_day", F.max("_day").over(by_client)).where("_asks and feature_day is not null").select(CLIENT, "_at", "feature_day")

    month = F.sequence(F.date_add(frame_start_exclusive(F.col("feature_day")), 1), "feature_day")
    frames = latest.withColumn(EVENT_TIME, F.explode(month))
    by_day = Window.partitionBy(CLIENT, EVENT_TIME).orderBy("_at")
    then = known.unionByName(frames, allowMissingColumns=True).withColumns({p: F.sum(p).over(by_day) for p in PARTIALS})
    totals = then.where(f"feature_day is not null and {N_ROWS} is not null").groupBy(CLIENT, "_at", "feature_day").agg(*(F.sum(p).alias(p) for p in PARTIALS))
    features = finish_features(totals).select(F.col(CLIENT).alias("_client"), "_at", "feature_day", *FEATURE_COLUMNS)
    same = (F.col(CLIENT) == F.col("_client")) & (F.col(decided_at) == F.col("_at"))
    return decisions.join(features, same, "left").select(*(decisions[f"`{c}`"] for c in decisions.columns), "feature_day", *FEATURE_COLUMNS)
