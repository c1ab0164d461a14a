"""Alerts and reports that are issued once and for good while daily records keep arriving.

Both jobs read records in the order in which they were received, and their clock is the latest time of
receipt read so far.  How records are cut into batches makes no difference.

* :func:`start_silence_alerts` keeps each person's current run of records as a session window.
* :func:`start_weekly_reports` keeps sums for each person and week as a table by week, so a report reads its
  own week only, and a person with many records adds one row a batch.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pacelake.functions.dates import parse_mdy
from pacelake.schemas import MINUTE_COLUMNS

SILENCE = datetime.timedelta(hours=72)
#: Days after a week's Monday at which its report closes, at 00:00 UTC.
CLOSES_AFTER_DAYS = 14

#: Merges a person's records within each input partition first, so that someone with very many sends on few rows.
MERGE_EARLY = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def start_silence_alerts(records: DataFrame, out_path: str, checkpoint: str, silence: datetime.timedelta = SILENCE) -> StreamingQuery:
    """Append one alert to ``out_path`` whenever nothing arrived from a person for longer than ``silence``.

    Records without an Id are left out; any other record is a sign of life.  A person's records form a
    session until the silence after one of them is too long, and its end is the time of the alert.  An alert
    is raised once a later record of anyone has been read; the clock has steps of a millisecond.  A person who
    never returns gets one last alert.
    """
    spark = records.sparkSession
    gap = f"{silence // datetime.timedelta(microseconds=1)} microseconds"
    # The watermark stays one millisecond behind, so that a record received right at a session's end still extends it.
    seen = records.where(F.col("Id").isNotNull()).select("Id", "received_at").withWatermark("received_at", "1 millisecond")
    sessions = seen.groupBy("Id", F.session_window("received_at", gap)).agg(F.max("received_at").alias("last_received_at"))
    alerts = sessions.select("Id", "last_received_at", F.col("session_window.end").alias("alert_at"))
    writer = alerts.writeStream.format("parquet").outputMode("append").option("path", out_path)
    before = spark.conf.get(MERGE_EARLY)
    spark.conf.set(MERGE_EARLY, "true")
    try:  # the query keeps the settings with which it starts
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(MERGE_EARLY, before)


SUMS = ["TotalSteps", "cents", "Calories", *MINUTE_COLUMNS]


def start_weekly_reports(records: DataFrame, work_dir: str, checkpoint: str, closes_after: int = CLOSES_AFTER_DAYS) -> StreamingQuery:
    """Write each week's totals per person once, when the week has closed; see :func:`read_weekly_reports`.

    A week closes ``closes_after`` days after its Monday.  Its report is issued when a record received at or
    after that time has been read.  Records that come too late change no report and go to ``work_dir/late``.
    Records without a valid date are left out.  Every batch writes its own partitions, so a batch that is
    repeated after a stop replaces what it wrote before.
    """
    spark = records.sparkSession

    def write(rows: DataFrame, name: str, *by: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(f"{work_dir}/{name}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        day = parse_mdy(F.col("ActivityDate"))
        dated = batch.withColumn("day", day).where(F.col("day").isNotNull()).withColumn("week_start", F.trunc("day", "week"))
        closing = F.date_add("week_start", closes_after)
        # Weeks close at midnight UTC, so the clock only needs the day on which a record was received.
        received = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
        write(dated.agg(F.max(received).alias("clock")).withColumn("batch", F.lit(batch_id)), "clock", "batch")
        clocks = spark.read.schema("clock date, batch int").parquet(f"{work_dir}/clock").where(F.col("batch") <= batch_id)
        before, now = clocks.agg(F.max(F.when(F.col("batch") < batch_id, F.col("clock"))), F.max("clock")).first()
        if now is None:
            return
        late = (received >= closing) | F.coalesce(F.lit(before).cast("date") >= closing, F.lit(False))
        write(dated.where(late).drop("day").withColumn("batch", F.lit(batch_id)), "late", "batch")

        cents = (F.col("TotalDistance").cast("decimal(18,2)") * 100).cast("long")
        in_time = dated.where(~late).withColumn("cents", cents)
        # The days of a week are the bits of one number, which merges over batches as sums do.
        days = F.bit_or(F.call_function("shiftleft", F.lit(1), F.weekday("day"))).alias("days")
        parts = in_time.groupBy("Id", "week_start").agg(days, *[F.sum(c).alias(c) for c in SUMS])
        write(parts.withColumn("batch", F.lit(batch_id)), "sums", "week_start", "batch")

        schema = "Id long, days int, " + ", ".join(f"{c} long" for c in SUMS) + ", week_start date, batch int"
        due = (closing <= F.lit(now)) & F.coalesce(closing > F.lit(before).cast("date"), F.lit(True))
        sums = spark.read.schema(schema).parquet(f"{work_dir}/sums").where(due & (F.col("batch") <= batch_id))
        days = F.bit_count(F.bit_or("days")).cast("long").alias("days")
        totals = sums.groupBy("Id", "week_start").agg(days, *[F.sum(c).alias(c) for c in SUMS])
        write(totals.withColumn("issued_by", F.lit(batch_id)), "reports", "issued_by")

    return records.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_weekly_reports(spark: SparkSession, work_dir: str) -> DataFrame:
    """All reports issued so far, with the columns of the weekly totals."""
    schema = "Id long, week_start date, days long, " + ", ".join(f"{c} long" for c in SUMS) + ", issued_by int"
    distance = (F.col("cents") / 100).alias("TotalDistance")
    return spark.read.schema(schema).parquet(f"{work_dir}/reports").select(
        "Id", "week_start", "days", "TotalSteps", distance, "Calories", *MINUTE_COLUMNS
    )
