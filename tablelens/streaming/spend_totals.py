"""Daily card-spend totals maintained by a Structured Streaming query.

Card-spending deliveries land as Parquet files in a folder, oldest load
first. The query reads them with the declared raw schema and

1. validates and canonicalises each record exactly as the batch ingest
   does (stream-static join to the district lookup, fixed industry list);
2. drops repeated deliveries of a ``txn_id`` with streaming
   de-duplication on (txn_id, txn_ts) under a watermark on ``txn_ts``;
3. sums amount, records and uses per district, industry and one-day
   event-time window, with the same watermark;
4. upserts each micro-batch's changed totals into a versioned Parquet
   table (``foreachBatch``).

Why no record is lost and no copy counted twice: files arrive in load
order and a record is loaded at most ``max_lateness`` after ``txn_ts``.
The watermark never exceeds the latest ``txn_ts`` already seen minus
``max_lateness``, and every earlier ``txn_ts`` is at most its record's
load time, so a new record's ``txn_ts`` is never behind the watermark.
De-duplication state for a ``txn_id`` lives until the watermark passes its
``txn_ts``; by then no copy can arrive any more. State is bounded by the
records of one lateness span, not by the stream's history.

The sink writes version ``v=<batch id>`` as the previous version with the
changed keys replaced. A replayed batch rewrites the same version from the
same inputs, so restarts after a failure are exactly-once; readers take
the newest version that carries a ``_SUCCESS`` marker. The totals table is
bounded by districts x industries x days, independent of record volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablelens.plans.spending import classify_spend, valid_spend
from tablelens.sources.tables import SCHEMAS

KEYS = ["district", "industry", "spend_date"]
TOTALS_SCHEMA = ("district string, industry string, spend_date date, total_amount double, "
                 "n_records bigint, n_uses bigint")
MAX_LATENESS = "40 days"


def daily_totals(valid: DataFrame) -> DataFrame:
    """Batch form: totals per district, industry and calendar day of ``txn_ts``."""
    return (valid.groupBy("district", "industry", F.to_date("txn_ts").alias("spend_date"))
            .agg(F.sum("amount").alias("total_amount"),
                 F.count(F.lit(1)).alias("n_records"),
                 F.sum(F.col("n_uses").cast("long")).alias("n_uses")))


def utc_instant(ntz) -> "F.Column":
    """The instant whose UTC wall time equals the timestamp_ntz ``ntz``.

    Watermarks need an instant type; computing it from the date and the
    seconds of day keeps it independent of the session time zone, so day
    windows on it are exactly calendar days of ``ntz``.
    """
    c = F.col(ntz) if isinstance(ntz, str) else ntz
    seconds = (F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("decimal(20,6)")
               * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.date_part(F.lit("SECOND"), c))
    return F.timestamp_micros((seconds * 1_000_000).cast("long"))


def streaming_totals(deliveries: DataFrame, districts: DataFrame,
                     max_lateness: str = MAX_LATENESS) -> DataFrame:
    """Streaming form of ``daily_totals`` over a stream of raw deliveries."""
    classified = classify_spend(deliveries, districts)
    valid = (classified.where(F.col("reason").isNull())
             .select(F.col("txn_id"), utc_instant("txn_ts").alias("event_ts"),
                     F.to_date("txn_ts").alias("spend_date"),
                     F.col("canon_district").alias("district"),
                     F.col("canon_industry").alias("industry"),
                     F.col("amount"), F.col("n_uses")))
    unique = valid.withWatermark("event_ts", max_lateness).dropDuplicates(["txn_id", "event_ts"])
    # The day window is a function of spend_date; it only lets the watermark
    # retire finished days from the aggregation state.
    per_day = (unique.groupBy("district", "industry", "spend_date",
                              F.window("event_ts", "1 day").alias("w"))
               .agg(F.sum("amount").alias("total_amount"),
                    F.count(F.lit(1)).alias("n_records"),
                    F.sum(F.col("n_uses").cast("long")).alias("n_uses")))
    return per_day.select(*KEYS, "total_amount", "n_records", "n_uses")


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(conf)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(),
                                                                             "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current totals: the newest complete version of the upsert table."""
    versions = _versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{table_dir}/v={versions[-1]}")


def upsert_batch(table_dir: str):
    """``foreachBatch`` function replacing the changed keys of the totals table."""
    def write(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        earlier = [v for v in _versions(spark, table_dir) if v < batch_id]
        changed = changed.select(*TOTALS_SCHEMA_COLUMNS)
        if earlier:
            current = spark.read.schema(TOTALS_SCHEMA).parquet(f"{table_dir}/v={earlier[-1]}")
            merged = current.join(changed.select(*KEYS), KEYS, "left_anti").unionByName(changed)
        else:
            merged = changed
        merged.write.mode("overwrite").parquet(f"{table_dir}/v={batch_id}")
    return write


TOTALS_SCHEMA_COLUMNS = [c.split()[0] for c in TOTALS_SCHEMA.split(", ")]


def start_totals_stream(spark: SparkSession, deliveries_path: str, districts: DataFrame,
                        table_dir: str, checkpoint: str, *, max_files_per_trigger: int = 4,
                        max_lateness: str = MAX_LATENESS,
                        available_now: bool = True) -> StreamingQuery:
    """Start the totals stream over Parquet deliveries under ``deliveries_path``.

    ``checkpoint`` holds offsets and operator state on shared storage; a
    query restarted with the same checkpoint resumes where it stopped.
    With ``available_now`` the query processes everything present, in
    micro-batches of ``max_files_per_trigger`` files, and then stops.
    """
    raw = (spark.readStream.schema(SCHEMAS["card_spend"])
           .option("maxFilesPerTrigger", max_files_per_trigger)
           .parquet(deliveries_path))
    totals = streaming_totals(raw, districts, max_lateness)
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_batch(table_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
