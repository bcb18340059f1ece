"""Scheduled daily runs on tables that live on between runs.

Raw tables are kept in parts by the month their rows were last loaded, which keeps the number of files and folders
small, and marts by the day of the run that wrote a row.  A run looks up the keys it changes in the key columns alone, and rewrites only the parts that hold them.
Running the same day again gives the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmart.functions.times import utc_literal
from vitalmart.operators import changes, documents, incremental, quality, reports, staging
from vitalmart.operators import marts as mart_rows
from vitalmart.operators import observations as obs
from vitalmart.operators.raw_tables import load_resource, quarantine, raw_value_columns
from vitalmart.operators.records import KEY_OF, RAW_TABLE_OF, by_resource
from vitalmart.operators.reports import decoded_text
from vitalmart.plans import common
from vitalmart.plans.marts import MART_BUILDERS, MART_COLUMNS
from vitalmart.plans.reports import REPORT_FOLDER, report_feed_rows
from vitalmart.plans.store import TableStore
from vitalmart.sources import landing

TIMED = ("cycles", "sleeps", "workouts")


def month_part(time: Column) -> Column:
    return F.coalesce(F.date_format(time, "yyyy-MM"), F.lit("none"))


def parts_of(rows: DataFrame) -> list[str]:
    """The distinct parts that rows belong to; there is at most one for each month or day."""
    return [r[0] for r in rows.select("part").distinct().collect()]


def merge(store: TableStore, name: str, key: str, values: list[str], arrivals: DataFrame,
          deleted: DataFrame | None = None) -> DataFrame:
    """Delete the keys in ``deleted``, then upsert ``arrivals``, in the parts of the table that this touches.

    ``arrivals`` carry key, values, batch_id, seq and fetched_at.  They are few next to the rows they are chosen from,
    so they are stored first and not chosen again for each step.
    """
    if not store.has(name):
        rows = changes.upsert_last_wins(None, arrivals, [key], values)
        return store.replace(name, rows.withColumn("part", month_part(F.col("updated_at"))))
    arrivals = store.write(f"arrived_{name}", arrivals.select(key, *values, "batch_id", "seq", "fetched_at"))
    keys = arrivals.select(key) if deleted is None else arrivals.select(key).union(deleted.select(key))
    touched = parts_of(store.read(name).select(key, "part").join(keys.distinct(), key, "left_semi").select("part").union(
        arrivals.select(month_part(F.col("fetched_at")).alias("part"))))
    if not touched:
        return store.read(name)
    old = store.read_parts(name, touched)
    if deleted is not None:
        # a key that comes again keeps the time of its first load, so that a repeated run changes nothing
        gone = deleted.select(key).distinct().join(arrivals.select(key), key, "left_anti")
        old = old.join(gone, key, "left_anti")
    rows = changes.upsert_last_wins(old, arrivals, [key], values)
    return store.replace(name, rows.withColumn("part", month_part(F.col("updated_at"))), touched)


class DailyRuns:
    """The daily job: ``run`` may be called day after day, each time in a new process, on one folder."""

    def __init__(self, spark: SparkSession, store: TableStore, records: DataFrame, feed: DataFrame, files: DataFrame,
                 documents_before: DataFrame):
        self.spark, self.store, self.files, self.documents_before = spark, store, files, documents_before
        self.records, self.feed = records, feed
        self._typed: dict[str, DataFrame] = {}

    def typed(self, resource: str) -> DataFrame:
        """Records of a resource with their reasons, typed once and kept on storage for all runs of this process.

        All rejected ones are kept as ``rejected`` too, in the form of the quarantine.
        """
        if not self._typed:
            labs = obs.typed_observations(self.feed).withColumnRenamed("received_at", "fetched_at")
            self._typed = by_resource(common.typed_arrivals(self.store, self.records))
            self._typed["observations"] = self.store.write("typed_observations", labs)
            wearable = quarantine(self.records, typed={r: self._typed[r] for r in RAW_TABLE_OF})
            lab = self._typed["observations"].filter(F.size("reasons") > 0).select(
                F.lit("lab").alias("source"), "seq", F.lit("Observation").alias("resource"), "reasons", "batch_id", F.col("raw").alias("payload"))
            self._typed["rejected"] = self.store.write("typed_rejected", wearable.unionByName(lab))
        return self._typed[resource]

    def valid(self, resource: str) -> DataFrame:
        return self.typed(resource).filter(F.size("reasons") == 0)

    def run(self, as_of: str) -> dict[str, DataFrame]:
        """Replace yesterday's activity, add lab records and reports, extend the marts, then test them.

        The first run on an empty folder loads everything landed so far and builds the marts.
        """
        day = int(as_of[:10].replace("-", ""))
        earlier = self.store.parts("quarantine")
        first = not self.store.has("cycles")
        if first:
            self._load_all(day)
        else:
            self._refresh_yesterday(as_of, day)
        self._add_lab_records(int(earlier[-1].replace("-", "")) if earlier else 0, day)
        self._add_reports(as_of)
        self._quarantine(F.col("batch_id") <= day if first else F.col("batch_id") == day, as_of[:10])
        marts = {name: self._extend(name, as_of) for name in MART_BUILDERS}
        self.store.write("mart_tests", quality.mart_tests(marts))
        self.store.commit()
        return marts

    def _quarantine(self, due: Column, day: str) -> None:
        rejected = self.typed("rejected").filter(due).dropDuplicates(["source", "seq"])
        self.store.replace("quarantine", rejected.withColumn("part", F.lit(day)), [day])

    def _load_all(self, day: int) -> None:
        for resource in (*TIMED, "recoveries"):
            merge(self.store, resource, KEY_OF[resource], raw_value_columns(resource), self.valid(resource).filter(F.col("batch_id") <= day))
        for resource in ("profile", "body"):
            self.store.write(RAW_TABLE_OF[resource], load_resource(self.records, resource, typed=self.typed(resource).filter(F.col("batch_id") <= day)))

    def _refresh_yesterday(self, as_of: str, day: int) -> None:
        hi = F.date_trunc("day", utc_literal(as_of))
        inside = changes.in_window(F.col("start"), hi - F.expr("INTERVAL 1 DAY"), hi)
        removed = self.store.read("cycles").filter(inside).select(F.col("id").alias("cycle_id"))
        for resource in TIMED:
            fetched = self.valid(resource).filter((F.col("batch_id") <= day) & inside)
            merge(self.store, resource, "id", raw_value_columns(resource), fetched, self.store.read(resource).filter(inside))
        cycles = self.store.read("cycles").filter(inside).select(F.col("id").alias("cycle_id"))
        fetched = self.valid("recoveries").filter(F.col("batch_id") <= day).join(cycles, "cycle_id", "left_semi")
        merge(self.store, "recoveries", "cycle_id", raw_value_columns("recoveries"), fetched, removed)

    def _add_lab_records(self, loaded: int, day: int) -> None:
        """Lab batches since the last run's day; that day is loaded again, as it may have grown."""
        due = F.col("batch_id").between(min(loaded, day), day)
        patients = obs.flatten_patients(self.feed.filter(due)).withColumnRenamed("received_at", "fetched_at")
        merge(self.store, "patient", "id", ["raw"], patients)
        merge(self.store, "observations", "id", common.OBSERVATION_VALUES, self.valid("observations").filter(due))

    def _add_reports(self, as_of: str) -> None:
        """Store new report files and extract every pending document; those that do not decode stay pending."""
        by_day = lambda rows: rows.withColumn("part", month_part(F.col("uploaded_at")))
        if not self.store.has("lab_pdfs"):
            self.store.replace("lab_pdfs", by_day(self.documents_before.select(*documents.STORE_COLUMNS)))
        held = self.store.read("lab_pdfs")
        landed = self.files.filter(F.col("modified_at") < utc_literal(as_of))
        new = by_day(documents.store_documents(held, documents.scan_report_files(landed, REPORT_FOLDER)))
        pending = self.store.write("pending_documents", held.filter("parsed_at is null").unionByName(new))
        found = self.store.write("report_observations", obs.typed_observations(
            report_feed_rows(reports.report_observations(pending), as_of)).withColumnRenamed("received_at", "fetched_at"))
        merge(self.store, "observations", "id", common.OBSERVATION_VALUES, found.filter(F.size("reasons") == 0))
        touched = parts_of(pending)
        if touched:
            stamp = F.when(decoded_text(F.col("pdf_data")).isNotNull(), utc_literal(as_of))
            others = self.store.read_parts("lab_pdfs", touched).join(pending.select("sha256"), "sha256", "left_anti")
            self.store.replace("lab_pdfs", others.unionByName(pending.withColumn("parsed_at", stamp)), touched)

    def _extend(self, name: str, as_of: str) -> DataFrame:
        """Add the staged rows after the mart's latest time; rows whose key comes again are replaced."""
        spec, builder, source = MART_BUILDERS[name]
        raw = self.store.read(source)
        rows = mart_rows.mart_vitals(staging.stage_recoveries(raw), utc_literal(as_of)) if name == "unified_vitals" else builder(raw)
        rows = rows.select(*MART_COLUMNS[name], F.lit(as_of[:10]).alias("part"))
        if not self.store.has(name):
            return self.store.replace(name, rows)
        target = self.store.read(name)
        batch = self.store.write(f"added_{name}", incremental.incremental_high_water(rows, target, spec.time))
        if batch.isEmpty():
            return target
        touched = parts_of(target.select(spec.key, "part").join(batch.select(spec.key), spec.key, "left_semi").select("part").union(batch.select("part")))
        return self.store.replace(name, incremental.incremental_replace_by_key(self.store.read_parts(name, touched), batch, spec.key), touched)


def mart_keys(marts: dict[str, DataFrame]) -> DataFrame:
    """One row for each mart row: mart, row_key, event_time and the day of the run that wrote it."""
    return common.union_all([df.select(
        F.lit(name).alias("mart"), F.col(MART_BUILDERS[name][0].key).cast("string").alias("row_key"),
        F.col(MART_BUILDERS[name][0].time).alias("event_time"), F.col("part").cast("date").alias("run_day"))
        for name, df in marts.items()])


def week_of_daily_runs(spark: SparkSession, folder: str, first: str = "2025-06-24", days: int = 8) -> DataFrame:
    """Runs at 01:00 UTC on each day of a week, all on the same stored tables; the final mart rows."""
    last = dt.date.fromisoformat(first) + dt.timedelta(days=days - 1)
    until = F.col("batch_id") <= int(last.strftime("%Y%m%d"))
    job = DailyRuns(spark, TableStore(spark, label="daily-runs"), common.records(spark, folder).filter(until),
                    common.feed(spark, folder).filter(until), landing.report_files(spark, folder), landing.report_store(spark, folder))
    for k in range(days):
        marts = job.run(f"{last - dt.timedelta(days=days - 1 - k)}T01:00:00Z")
    return mart_keys(marts)
