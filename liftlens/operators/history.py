"""What happens to a report, a stairlift or a mail over time.

The questions here look at the event before or after each event of a key. One busy stairlift can hold a
large share of all events, so its events are first compared within a day, and then its days with each
other: no task receives the whole history of a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liftlens.functions.text import float_text
from liftlens.functions.time import elapsed_days
from liftlens.operators.lookups import add_title
from liftlens.operators.ranking import exact_quantiles
from liftlens.operators.statuses import decode_status


def status_history(reports: DataFrame, dim: DataFrame) -> DataFrame:
    """The periods that each report spent in one status, from its export snapshots.

    A snapshot is a row with an update time. Where several rows of a report share that time, the
    latest export counts, then the greatest status code. ``valid_to`` and ``days`` are NULL in the
    last period. Exports that are loaded twice change nothing.
    """
    snapshots = (
        reports.where(F.col("UpdatedAt").isNotNull())
        .groupBy("SR_ID", F.col("UpdatedAt").alias("valid_from"))
        .agg(F.max(F.struct("source_file", "StatusFlag_ID")).getField("StatusFlag_ID").alias("StatusFlag_ID"))
    )
    in_time = Window.partitionBy("SR_ID").orderBy("valid_from")
    before = F.lag("status_label").over(in_time)
    starts = (
        decode_status(snapshots, dim)
        .withColumn("changed", before.isNull() | (before != F.col("status_label")))
        .where("changed")
    )
    return starts.withColumn("valid_to", F.lead("valid_from").over(in_time)).select(
        "SR_ID", "status_label", "valid_from", "valid_to", elapsed_days(F.col("valid_from"), F.col("valid_to")).alias("days")
    )


def change_log(reports: DataFrame) -> DataFrame:
    """What each export changed: one row per report, export and field that differs from its previous export.

    If an export holds a report several times, its latest update counts, then the greatest status code,
    then the greatest value of each other column in turn; NULL is lowest. Values are given as text, and
    exports that are loaded twice change nothing.
    """
    fields = [name for name in reports.columns if name not in ("SR_ID", "source_file")]
    ranked = ["UpdatedAt", "StatusFlag_ID", *(name for name in fields if name not in ("UpdatedAt", "StatusFlag_ID"))]
    # placed by report, so that the comparison of its exports needs no second shuffle
    rows = reports.repartition("SR_ID").groupBy("SR_ID", "source_file").agg(F.max(F.struct(*ranked)).alias("new"))
    in_turn = Window.partitionBy("SR_ID").orderBy("source_file")
    pairs = rows.select(
        "SR_ID", "source_file", "new", F.lag("source_file").over(in_turn).alias("previous_file"), F.lag("new").over(in_turn).alias("old")
    ).where("previous_file is not null")

    def as_text(row: str, name: str) -> Column:
        value, kind = F.col(row)[name], reports.schema[name].dataType.typeName()
        if kind.startswith("timestamp"):
            return F.date_format(value, "yyyy-MM-dd HH:mm:ss")
        return float_text(value) if kind == "double" else value.cast("string")

    changes = [
        F.when(
            ~F.col("new")[name].eqNullSafe(F.col("old")[name]),
            F.struct(F.lit(name).alias("column"), as_text("old", name).alias("old_value"), as_text("new", name).alias("new_value")),
        )
        for name in fields
    ]
    found = pairs.select("SR_ID", "source_file", "previous_file", F.explode(F.array_compact(F.array(*changes))).alias("change"))
    return found.select("SR_ID", "source_file", "change.column", "previous_file", "change.old_value", "change.new_value")


def first_created(reports: DataFrame) -> DataFrame:
    """``(SR_ID, created)``: the earliest creation time of each report that has one."""
    dated = reports.where(F.col("SR_ID").isNotNull() & F.col("CreatedAt").isNotNull())
    return dated.groupBy("SR_ID").agg(F.min("CreatedAt").alias("created"))


def lift_links(asset_links: DataFrame) -> DataFrame:
    """The distinct ``(SR_ID, ChairLift_ID)`` links without NULLs."""
    return asset_links.select("SR_ID", "ChairLift_ID").dropna().distinct()


def gaps(events: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """``keys`` and ``days`` between consecutive events of a key; one row less than its events."""
    day = F.to_date(time)
    by_day = events.select(*keys, time, day.alias("day"))
    before = F.lag(time).over(Window.partitionBy(*keys, "day").orderBy(time))
    within = by_day.select(*keys, before.alias("from"), F.col(time).alias("to"))
    days = by_day.groupBy(*keys, "day").agg(F.min(time).alias("to"), F.max(time).alias("last"))
    before = F.lag("last").over(Window.partitionBy(*keys).orderBy("day"))
    between = days.select(*keys, before.alias("from"), "to")
    both = within.unionByName(between).where(F.col("from").isNotNull())
    return both.select(*keys, elapsed_days(F.col("from"), F.col("to")).alias("days"))


def repeat_faults(reports: DataFrame, asset_links: DataFrame, observations: DataFrame) -> DataFrame:
    """Per problem category, the stairlifts that report it again and the median days in between.

    A case is a stairlift, a problem title and a report, at the report's first creation time. Repeated
    rows and links change nothing.
    """
    # a report holds few distinct observations, however often it is exported
    per_report = reports.where(F.col("SR_ID").isNotNull()).groupBy("SR_ID").agg(
        F.min("CreatedAt").alias("created"), F.collect_set("ProblemObservation_ID").alias("ids")
    )
    observed = per_report.where(F.col("created").isNotNull()).select("SR_ID", "created", F.explode("ids").alias("id"))
    titled = add_title(observed, observations, "id", "problem").where(F.col("problem").isNotNull())
    cases = titled.select("SR_ID", "created", "problem").distinct().join(lift_links(asset_links), "SR_ID")
    per_lift = cases.groupBy("problem", "ChairLift_ID").agg(F.count("*").alias("n"))
    counts = per_lift.groupBy("problem").agg(F.count("*").alias("lifts"), F.count_if(F.col("n") > 1).alias("repeat_lifts"))
    waits = gaps(cases, ["problem", "ChairLift_ID"], "created")
    medians = exact_quantiles(waits, ["problem"], "days", {"median_days": 0.5})
    return counts.join(medians, "problem", "left").select(
        "problem", "lifts", "repeat_lifts", (100.0 * F.col("repeat_lifts") / F.col("lifts")).alias("repeat_pct"), "median_days"
    )


def link_mails(mails: DataFrame, reports: DataFrame, asset_links: DataFrame) -> DataFrame:
    """Each mail record with the latest report created for its stairlift at or before its date.

    Equal creation times go to the greatest report id. A mail without such a report keeps NULLs.
    """
    created = first_created(reports).join(lift_links(asset_links), "SR_ID")
    found = F.struct("created", "SR_ID")
    events = created.select(
        F.col("ChairLift_ID").alias("up_number"), F.col("created").alias("date"), found.alias("report"), F.lit(None).cast("string").alias("file_name"),
        F.lit(False).alias("is_mail"),
    ).unionByName(mails.select("file_name", "up_number", "date", F.lit(True).alias("is_mail")), allowMissingColumns=True)
    events = events.withColumn("day", F.to_date("date"))
    # equal times are in the frame, so a report created at the mail's own time counts
    so_far = Window.partitionBy("up_number", "day").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_day = events.withColumn("report", F.max("report").over(so_far)).where("is_mail")
    earlier_days = Window.partitionBy("up_number").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("up_number", "day").agg(F.max("report").alias("last")).select(
        "up_number", "day", F.max("last").over(earlier_days).alias("earlier")
    )
    report = F.coalesce("report", "earlier")
    return same_day.join(days, ["up_number", "day"], "left").select(
        "file_name", "up_number", "date", report["SR_ID"].alias("SR_ID"), report["created"].alias("created"),
        elapsed_days(report["created"], F.col("date")).alias("days"),
    )
