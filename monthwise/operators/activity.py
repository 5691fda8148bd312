"""When clients are quiet, where they are at home, and what late rows change.

A row dated ``e`` lies in the trailing months of an unbroken run of days that
starts with ``e``. The reports work on these runs, after reducing rows to one
per client (and cell) and day, so a busy client costs no more than its days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthwise.functions.dates import check_range, event_day, frame_end, in_trailing_month, month_ends
from monthwise.functions.transactions import AMOUNT, CLIENT, EVENT_TIME, EVENT_TYPE, pack_text, unpack_text
from monthwise.operators.dense import daily_frames


def activity_gaps(rows: DataFrame, start, end, time_col: str = EVENT_TIME) -> DataFrame:
    """Each client's longest run of days in ``[start, end]`` with an empty trailing month.

    Of equally long runs the latest counts. ``dormant_days`` is the length of
    the run that ends on ``end``. Clients with undated rows only are quiet
    throughout; clients that are never quiet have 0 days and no dates.
    """
    first, last = check_range(start, end)
    days = rows.select(CLIENT, event_day(time_col).alias("_day")).distinct()
    # Before a client's first day lies a run that no frame reaches.
    edge = days.select(CLIENT).distinct().select(CLIENT, F.lit(None).cast("date").alias("_day"))
    following = F.lead("_day").over(Window.partitionBy(CLIENT).orderBy(F.col("_day").asc_nulls_first()))
    runs = days.where("_day is not null").unionByName(edge).select(
        CLIENT,
        F.greatest(F.date_add(frame_end(F.col("_day")), 1), F.lit(first)).alias("gap_start"),
        F.least(F.date_sub(following, 1), F.lit(last)).alias("gap_end"),
    )
    length = F.greatest(F.datediff("gap_end", "gap_start") + 1, F.lit(0)).cast("long")
    runs = runs.withColumn("gap_days", length)
    longest = F.max(F.when(F.col("gap_days") > 0, F.struct("gap_days", "gap_start", "gap_end"))).alias("_gap")
    dormant = F.max(F.when(F.col("gap_end") == F.lit(last), F.col("gap_days"))).alias("_dormant")
    found = runs.groupBy(CLIENT).agg(longest, dormant)
    return found.select(
        CLIENT,
        F.coalesce("_gap.gap_days", F.lit(0)).cast("long").alias("gap_days"),
        "_gap.gap_start",
        "_gap.gap_end",
        F.coalesce("_dormant", F.lit(0)).cast("long").alias("dormant_days"),
    )


def home_cell_features(geo: DataFrame, start, end, cell_col: str = "geohash_5", time_col: str = EVENT_TIME) -> DataFrame:
    """Per client and day of ``[start, end]``, the most frequent cell of its trailing month.

    ``home_share`` is that cell's part of all the month's rows, those without a
    cell included. Of equally frequent cells the first in byte order counts.
    Days with an empty trailing month give no row.
    """
    first, last = check_range(start, end)
    counts = (
        geo.select(CLIENT, F.col(cell_col).alias("_cell"), event_day(time_col).alias("_day"))
        .where(F.col("_day").isNotNull())
        .groupBy(CLIENT, "_cell", "_day")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    # A day's rows count in the frames of an unbroken run of days, which lies in two
    # months at most. Runs are cut there, so each client's months spread over all tasks,
    # and become days only after the last shuffle.
    enters, stays = F.greatest("_day", F.lit(first)), F.least(frame_end(F.col("_day")), F.lit(last))
    runs = counts.where(enters <= stays).select(pack_text(F.col(CLIENT)).alias(CLIENT), "_cell", "_n", enters.alias("_from"), stays.alias("_until"))
    halves = F.array(
        F.struct(F.trunc("_from", "month").alias("_month"), F.col("_from"), F.least("_until", F.last_day("_from")).alias("_until")),
        F.struct(F.trunc("_until", "month").alias("_month"), F.greatest("_from", F.trunc("_until", "month")).alias("_from"), F.col("_until")),
    )
    pieces = runs.select(CLIENT, "_cell", "_n", F.inline(F.array_distinct(halves)))
    # Between two bounds of a client's pieces (32 a month at most) nothing changes.
    month = Window.partitionBy(CLIENT, "_month")
    bounds = F.array_sort(F.array_union(F.collect_set("_from").over(month), F.collect_set(F.date_add("_until", 1)).over(month)))
    steps = F.transform("_bounds", lambda x, i: F.struct(x.alias("_start"), F.date_sub(F.get("_bounds", i + 1), 1).alias("_end")))
    held = F.filter(steps, lambda x: x["_start"].between(F.col("_from"), F.col("_until")))
    steady = (CLIENT, "_month", "_start", "_end")
    cells = pieces.withColumn("_bounds", bounds).select(CLIENT, "_month", "_cell", "_n", F.inline(held)).groupBy(*steady, "_cell").agg(F.sum("_n").alias("_n"))
    best = F.min(F.when(F.col("_cell").isNotNull(), F.struct((-F.col("_n")).alias("least"), F.col("_cell").alias("cell")))).alias("_home")
    months = cells.groupBy(*steady).agg(best, F.sum("_n").cast("long").alias("geo_events"))
    return months.select(
        unpack_text(F.col(CLIENT)).alias(CLIENT),
        F.explode(F.sequence("_start", "_end")).alias(EVENT_TIME),
        F.col("_home.cell").alias("home_cell"),
        (-F.col("_home.least") / F.col("geo_events")).alias("home_share"),
        "geo_events",
    )


def restated_features(delivered: DataFrame, late: DataFrame, start, end) -> DataFrame:
    """Daily features before and after a late delivery, where it reaches them.

    Both sides are normalized transactions. One row per client and day of
    ``[start, end]`` whose trailing month holds a late row; only rows dated in
    that range count.
    """
    first, last = check_range(start, end)
    inside = F.col(EVENT_TIME).between(F.lit(first), F.lit(last))
    touched = late.where(inside).select(F.col(CLIENT).alias("_client")).distinct()
    delivered = delivered.where(inside).join(touched, F.col(CLIENT).eqNullSafe(F.col("_client")), "left_semi")
    rows = delivered.withColumn("_late", F.lit(0)).unionByName(late.where(inside).withColumn("_late", F.lit(1)))
    before = F.col("_late") == 0
    days = rows.groupBy(CLIENT, EVENT_TIME).agg(
        F.sum("_late").alias("late"),
        *(
            measure.alias(f"{name}_{side}")
            for side, amount, kind in (("before", F.when(before, F.col(AMOUNT)), F.when(before, F.col(EVENT_TYPE))), ("after", F.col(AMOUNT), F.col(EVENT_TYPE)))
            for name, measure in (("sum", F.sum(amount)), ("amounts", F.count(amount)), ("typed", F.count(kind)))
        ),
    )
    measures = [c for c in days.columns if c not in (CLIENT, EVENT_TIME)]
    frames = daily_frames(days, (CLIENT,), measures, first, last).where("late > 0")
    features = {"avg_amount": lambda s: F.try_divide(f"sum_{s}", f"amounts_{s}"), "sum_amount": lambda s: F.coalesce(f"sum_{s}", F.lit(0.0)), "txn_count": lambda s: F.col(f"typed_{s}")}
    return frames.select(CLIENT, EVENT_TIME, *(made(side).alias(f"{name}_{side}") for name, made in features.items() for side in ("before", "after")))


def month_profile(transactions: DataFrame, geo: DataFrame, dialogs: DataFrame, start, end) -> DataFrame:
    """Transactions, locations and dialogs of each client's trailing month at month ends.

    ``transactions`` are normalized; the others have ``client_id``,
    ``event_time`` and ``geohash_5`` or ``embedding``. Each table is reduced by
    itself, so rows of one never multiply those of another.
    """
    ends = month_ends(start, end)
    # A row can lie in the months that end with its own month and with the next.
    month = F.explode(F.array(F.last_day("_day"), F.last_day(F.add_months("_day", 1))))

    def placed(df: DataFrame) -> DataFrame:
        days = df.withColumn("_day", event_day(EVENT_TIME)).withColumn("month_end", month)
        return days.where(F.col("month_end").isin(ends) & in_trailing_month(F.col("_day"), F.col("month_end")))

    key = (CLIENT, "month_end")
    paid = placed(transactions).groupBy(*key).agg(
        F.avg(AMOUNT).alias("avg_amount"), F.sum(AMOUNT).alias("sum_amount"), F.count(EVENT_TYPE).alias("txn_count")
    )
    cells = placed(geo).groupBy(*key, "geohash_5").agg(F.count(F.lit(1)).alias("_n"))
    seen = cells.groupBy(*key).agg(F.sum("_n").alias("geo_events"), F.count("geohash_5").alias("geo_cells"))
    talks = placed(dialogs)
    spoken = talks.groupBy(*key).agg(F.count(F.lit(1)).alias("dialogs"))
    places = talks.select(*key, F.posexplode("embedding").alias("_at", "_value")).groupBy(*key, "_at").agg(F.avg("_value").alias("_mean"))
    means = F.transform(F.array_sort(F.collect_list(F.struct("_at", "_mean"))), lambda x: x["_mean"])
    meant = places.groupBy(*key).agg(means.alias("dialog_embedding")).where(F.exists("dialog_embedding", lambda x: x.isNotNull()))
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), (paid, seen, spoken, meant))
    counts = ("txn_count", "geo_events", "geo_cells", "dialogs")
    found = parts.groupBy(*key).agg(*(F.max(c).alias(c) for c in ("avg_amount", "sum_amount", *counts)), F.first("dialog_embedding", ignorenulls=True).alias("dialog_embedding"))
    filled = {c: F.coalesce(c, F.lit(0)).cast("long") for c in counts} | {"sum_amount": F.coalesce("sum_amount", F.lit(0.0))}
    return found.withColumns(filled).select(*key, "avg_amount", "sum_amount", *counts, "dialog_embedding")
