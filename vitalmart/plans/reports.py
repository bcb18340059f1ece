"""Jobs over lab report files and the document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmart.functions.times import utc_literal
from vitalmart.operators import documents, reports
from vitalmart.operators import observations as obs
from vitalmart.operators.changes import upsert_last_wins
from vitalmart.plans import common
from vitalmart.plans.store import TableStore
from vitalmart.session import prepare
from vitalmart.sources import landing

REPORT_FOLDER = "landing/reports"


def _store(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return landing.report_store(spark, folder)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return landing.report_files(spark, folder)


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Non-blank lines of every stored document; undecodable documents are written aside."""
    store = _store(spark, folder)
    TableStore(spark, label="report-lines").write(
        "failed_documents", reports.failed_documents(store).select("sha256", "filename"))
    return reports.report_lines(store)


def report_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report lines split into test name, value column and range column."""
    return reports.report_columns(reports.report_lines(_store(spark, folder))).drop("line")


def report_values(spark: SparkSession, folder: str) -> DataFrame:
    """Number, comparator, unit and flag of each report value column."""
    return reports.report_values(reports.report_columns(reports.report_lines(_store(spark, folder))))


def report_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Reference range of each report range column."""
    return reports.report_ranges(reports.report_columns(reports.report_lines(_store(spark, folder))))


def report_observations(spark: SparkSession, folder: str) -> DataFrame:
    """One observation per distinct report line of each stored document."""
    return reports.report_observations(_store(spark, folder))


def scan_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report files directly inside the landing folder with a ``.pdf`` name."""
    return documents.scan_report_files(_files(spark, folder), REPORT_FOLDER)


def next_store(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, folder)
    new = documents.store_documents(store, documents.scan_report_files(_files(spark, folder), REPORT_FOLDER))
    return store.select(*documents.STORE_COLUMNS).unionByName(new)


def store_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The document store after adding new report files once per SHA-256."""
    return TableStore(spark, label="store").write("lab_pdfs", next_store(spark, folder))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Report files and stored documents sharing identical bytes."""
    return documents.duplicate_documents(_files(spark, folder), _store(spark, folder))


def pending_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 500 oldest unparsed stored documents."""
    return documents.pending_documents(_store(spark, folder), 500)


def mark_documents_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed stamps after decoding every pending stored document."""
    store = _store(spark, folder)
    picked = store.filter(F.col("parsed_at").isNull()).select("sha256")
    marked = documents.mark_documents_parsed(store, picked, utc_literal(common.DEFAULT_AS_OF))
    return marked.select("sha256", "parsed_at")


def report_feed_rows(report_obs: DataFrame, as_of: str) -> DataFrame:
    """Report observations shaped as lab feed rows, so they load like any Observation."""
    payloads = reports.observation_payloads(report_obs)
    batch = int(as_of[:10].replace("-", ""))
    return payloads.select(F.xxhash64("id").alias("seq"), F.lit(batch).cast("bigint").alias("batch_id"),
                           utc_literal(as_of).alias("received_at"), F.lit("Observation").alias("resource_type"),
                           "payload", "sha256")


def ingest_reports(spark: SparkSession, store: DataFrame, files: DataFrame, observations: DataFrame | None,
                   tables: TableStore, folder: str = REPORT_FOLDER, patient_id: str | None = None,
                   limit: int | None = None, as_of: str = common.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Store new files, extract the pending documents, upsert observations and stamp parsed ones.

    ``limit`` takes only so many of the oldest pending documents; by default all are processed.
    ``patient_id``, when given, is used for scanned files that name no patient.
    Returns the new store, the produced observations and the next raw
    observations table.
    """
    scanned = documents.scan_report_files(files, folder)
    if patient_id is not None:
        scanned = scanned.withColumn("patient_id", F.coalesce(F.col("patient_id"), F.lit(patient_id)))
    new_docs = documents.store_documents(store, scanned)
    stored = tables.write("lab_pdfs", store.select(*documents.STORE_COLUMNS).unionByName(new_docs))
    picked = documents.pending_documents(stored, limit)
    picked_docs = stored.join(picked.select("sha256"), "sha256", "left_semi")
    feed_rows = report_feed_rows(reports.report_observations(picked_docs), as_of)
    typed = obs.typed_observations(feed_rows.drop("sha256"))
    flat = typed.join(feed_rows.select(F.col("seq").alias("_s"), "sha256"), F.col("seq") == F.col("_s")).drop("_s")
    flat = tables.write("report_observations", flat)
    raw_obs = tables.write("observations", upsert_last_wins(
        observations, flat.withColumnRenamed("received_at", "fetched_at"), ["id"], common.OBSERVATION_VALUES))
    marked = tables.write("lab_pdfs", documents.mark_documents_parsed(stored, picked, utc_literal(as_of)))
    tables.commit()
    return {"store": marked, "produced": flat, "observations": raw_obs}


def job_ingest_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Report job over the landing folder: store, pick 500 pending, extract, upsert, stamp."""
    tables = TableStore(spark, label="report-job")
    out = ingest_reports(spark, _store(spark, folder), _files(spark, folder), None, tables, limit=500)
    return out["produced"].select("id", "patient_id", "value_num", "value_text", "unit", "reference_low",
                                  "reference_high", "abnormal_flag", "sha256")


def lab_mart_name_as_code(spark: SparkSession, folder: str) -> DataFrame:
    """Lab mart where report results use their test name as code and the upload time as date."""
    from vitalmart.functions.keys import lab_key_text, md5_hex
    from vitalmart.functions.numbers import pg_double_text
    from vitalmart.functions.json_fields import parse_payload

    tables = TableStore(spark, label="lab-mart-options")
    feed_obs = common.raw_observations(common.feed(spark, folder))
    out = ingest_reports(spark, _store(spark, folder), _files(spark, folder), feed_obs, tables)
    raw_obs = out["observations"]
    docs = out["store"].select("sha256", "uploaded_at")
    report_docs = out["produced"].select("id", "sha256")
    code_text = F.try_variant_get(parse_payload(F.col("raw")), "$.code.text", "string")
    rows = (raw_obs.join(report_docs, "id", "left").join(docs, "sha256", "left")
            .select(F.col("id").alias("raw_id"), F.col("patient_id").alias("user_id"),
                    F.coalesce(F.col("code"), code_text).alias("code"),
                    F.coalesce(F.col("effective_datetime"), F.col("uploaded_at")).alias("collected_at"),
                    F.coalesce(pg_double_text(F.col("value_num")), F.col("value_text")).alias("value_text")))
    return rows.select(md5_hex(lab_key_text(F.col("user_id"), F.col("collected_at"), F.col("code"))).alias(
        "lab_result_key"), "raw_id", "user_id", "collected_at", "code", "value_text")
