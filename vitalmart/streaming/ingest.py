"""Stream landed wearable records and report files into the raw tables and the document store.

Both streams use ``foreachBatch`` with the same pure functions as the batch
jobs.  The merges are keyed, ordered by ``(batch_id, seq)`` and idempotent, so a
micro-batch replayed after a restart from the checkpoint changes nothing, and
any split of the input into micro-batches ends in the same tables.

A micro-batch only writes what it brings, so its cost does not grow with the tables.
Readers merge these rows into the tables (``wearable_tables``, ``stored_documents``), and
a drained stream merges them once for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmart import schemas
from vitalmart.operators import documents, reports
from vitalmart.operators.raw_tables import load_raw_tables, quarantine, table_keys
from vitalmart.operators.records import RAW_TABLE_OF, by_resource, typed_feed
from vitalmart.plans.store import TableStore
from vitalmart.session import prepare

# Landed files are taken up to this size at a time, however many they are.
BYTES_PER_TRIGGER = 256 * 2**20
ARRIVALS = "wearable_arrivals/"
ADDED_DOCUMENTS = "added_documents/"


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _landed(spark: SparkSession, schema, source_path: str) -> DataFrame:
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", BYTES_PER_TRIGGER).parquet(source_path)


def wearable_tables(store: TableStore) -> dict[str, DataFrame]:
    """The six raw tables with the arrivals of every finished micro-batch."""
    current = {r: store.read(RAW_TABLE_OF[r]) for r in RAW_TABLE_OF} if store.has("cycles") else None
    if current and not store.names(ARRIVALS):
        return current
    schema = typed_feed(store.spark.createDataFrame([], schemas.WEARABLE_RECORDS)).schema
    return load_raw_tables(None, current=current, typed=by_resource(store.read_group(ARRIVALS, schema)))


def stream_wearable(spark: SparkSession, source_path: str, store: TableStore) -> dict[str, DataFrame]:
    """Upsert the six raw tables from a Parquet file stream until it is drained."""
    prepare(spark)

    def upsert(batch: DataFrame, epoch: int) -> None:
        typed = store.write(f"{ARRIVALS}epoch={epoch}", typed_feed(batch))
        rejected = quarantine(None, typed=by_resource(typed))
        store.write(f"quarantine/epoch={epoch}", rejected.dropDuplicates(["source", "seq"]))
        store.commit()

    query = (_landed(spark, schemas.WEARABLE_RECORDS, source_path).writeStream.foreachBatch(upsert)
             .option("checkpointLocation", f"{store.root}/checkpoints/wearable")
             .trigger(availableNow=True).start())
    _drain(query)
    if store.names(ARRIVALS):
        for r, df in wearable_tables(store).items():
            store.write(RAW_TABLE_OF[r], df)
        store.forget(ARRIVALS)
        store.commit()
    return wearable_tables(store)


def stored_documents(tables: TableStore, but: str | None = None) -> DataFrame:
    """The document store with the documents of every finished micro-batch, or without those of one, ``but``."""
    held = tables.read("lab_pdfs")
    return held.unionByName(tables.read_group(ADDED_DOCUMENTS, held.schema, but))


def stream_reports(spark: SparkSession, source_path: str, store_table: DataFrame, tables: TableStore,
                   folder: str = "landing/reports", as_of: str = "2025-07-22T01:00:00Z") -> DataFrame:
    """Store each newly landed report once and extract its observations, per micro-batch.

    ``store_table`` is the document store before the stream's first start; a restart goes on from ``tables``.
    """
    from vitalmart.functions.times import utc_literal

    prepare(spark)
    if not tables.has("lab_pdfs"):
        tables.write("lab_pdfs", store_table.select(*documents.STORE_COLUMNS))
        tables.commit()

    def ingest(batch: DataFrame, epoch: int) -> None:
        added = f"{ADDED_DOCUMENTS}epoch={epoch}"
        # a replayed micro-batch finds its own documents new again
        held = stored_documents(tables, but=added)
        new_docs = documents.store_documents(held, documents.scan_report_files(batch, folder))
        new_docs = tables.write(f"new_documents/epoch={epoch}", new_docs)
        tables.write(f"report_observations/epoch={epoch}", reports.report_observations(new_docs))
        tables.write(added, documents.mark_documents_parsed(new_docs, new_docs.select("sha256"), utc_literal(as_of)))
        tables.commit()

    query = (_landed(spark, schemas.REPORT_FILES, source_path).writeStream.foreachBatch(ingest)
             .option("checkpointLocation", f"{tables.root}/checkpoints/reports")
             .trigger(availableNow=True).start())
    _drain(query)
    if tables.names(ADDED_DOCUMENTS):
        tables.write("lab_pdfs", stored_documents(tables))
        tables.forget(ADDED_DOCUMENTS)
        tables.commit()
    schema = reports.report_observations(store_table.select(*documents.STORE_COLUMNS)).schema
    return tables.read_group("report_observations/", schema)


def stream_wearable_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Wearable records ingested as a stream; the drained raw tables' keys."""
    store = TableStore(spark, label="stream-wearable")
    tables = stream_wearable(spark, _single_file_glob(folder, "wearable_records.parquet"), store)
    return table_keys(tables)


def stream_report_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Report files picked up as a stream: observations of the documents the stream stored."""
    from vitalmart.sources import landing

    prepare(spark)
    tables = TableStore(spark, label="stream-reports")
    out = stream_reports(spark, _single_file_glob(folder, "report_files.parquet"), landing.report_store(spark, folder),
                         tables)
    return out.select("id", "sha256", "patient_id")


def _single_file_glob(folder: str, name: str) -> str:
    """A glob that matches exactly one landed file; a file stream needs a pattern, not a file path."""
    return f"{folder.rstrip('/')}/{name[:-1]}[{name[-1]}]"
