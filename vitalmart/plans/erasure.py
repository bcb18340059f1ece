"""Erase one person's health data from every landed and stored table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalmart.functions.json_fields import Field, typed_value, with_parsed
from vitalmart.plans import canonical_loads, common, marts
from vitalmart.plans.store import TableStore
from vitalmart.session import new_run_dir, prepare
from vitalmart.sources import landing

REPORT_TABLES = {"report_files": "content", "report_pdfs": "content", "report_store": "pdf_data"}
TABLES = ("wearable_records", "wearable_rescores", "api_pages", "lab_feed", *REPORT_TABLES, "identity_map", "patient_contacts")


def _names_user(doc: Column, account: int) -> Column:
    return typed_value(doc, Field("user_id", "user_id", "long")) == account


def marked(tables: dict[str, DataFrame], account: int, patient: str) -> dict[str, DataFrame]:
    """Every table with a column ``_theirs``: whether a row belongs to the person.

    Documents are also theirs when another document with the same bytes is, in any of the report tables.
    """
    text = lambda doc, path: typed_value(doc, Field("_", path, "string"))
    out = {}
    for name in ("wearable_records", "wearable_rescores"):
        out[name] = with_parsed(tables[name], "payload").withColumn(
            "_theirs", (F.col("account_id") == account) | _names_user(F.col("_doc"), account))
    records = F.try_variant_get("_doc", "$.records", "array<variant>")
    out["api_pages"] = with_parsed(tables["api_pages"], "body").withColumn(
        "_theirs", (F.col("account_id") == account) | F.exists(records, lambda r: _names_user(r, account)))
    subject = text(F.col("_doc"), "subject.reference")
    out["lab_feed"] = with_parsed(tables["lab_feed"], "payload").withColumn("_theirs", F.when(
        F.col("resource_type") == "Patient", text(F.col("_doc"), "id") == patient).when(
        F.col("resource_type") == "Observation", (subject == f"Patient/{patient}") | subject.startswith(f"Patient/{patient}/")))
    own = F.col("patient_id") == patient
    hashed = {name: tables[name].withColumn("_sha", F.when(F.length(data) > 0, F.sha2(data, 256))) for name, data in REPORT_TABLES.items()}
    theirs = common.union_all([df.filter(own & F.col("_sha").isNotNull()).select("_sha") for df in hashed.values()]).distinct()
    for name, df in hashed.items():
        out[name] = df.join(theirs.withColumn("_same", F.lit(True)), "_sha", "left").withColumn(
            "_theirs", F.coalesce(own, F.lit(False)) | F.col("_same").isNotNull())
    out["patient_contacts"] = tables["patient_contacts"].withColumn("_theirs", own)
    source, user = F.col("source_system"), F.col("source_user_id")
    out["identity_map"] = tables["identity_map"].withColumn(
        "_theirs", ((source == "whoop") & (user == str(account))) | ((source == "quest") & (user == patient)))
    return {name: df.withColumn("_theirs", F.coalesce("_theirs", F.lit(False))).select(*tables[name].columns, "_theirs") for name, df in out.items()}


def removed_rows(rows: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_key)`` of the person's rows; a row landed twice is listed once."""
    return common.union_all([df.filter("_theirs").select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("string").alias("row_key"))
                             for name, df in rows.items()]).distinct()


def erase(spark: SparkSession, folder: str, account: int, patient: str) -> tuple[DataFrame, str]:
    """Write all tables without the person into a new folder; return the removed rows and that folder.

    Marts and canonical tables are built again from what is left.  It is an error if a row of the person remains.
    """
    prepare(spark)
    rows = marked({name: landing.read_table(spark, folder, name) for name in TABLES}, account, patient)
    clean = new_run_dir(spark, "erased")
    for name, df in rows.items():
        df.filter("not _theirs").drop("_theirs").write.parquet(f"{clean}/{name}.parquet")
    store = TableStore(spark, label="after-erasure")
    removed = store.write("removed_rows", removed_rows(rows))
    left = removed_rows(marked({name: landing.read_table(spark, clean, name) for name in TABLES}, account, patient))
    if not left.isEmpty():
        raise RuntimeError("rows of the person are left")
    store.write_all(marts.first_build(spark, clean))
    canonical_loads.load(store, common.records(spark, clean), common.feed(spark, clean), landing.identity_map(spark, clean))
    return removed, clean


def erase_person(spark: SparkSession, folder: str, account: int = 10001, patient: str = "qp-000000demo") -> DataFrame:
    """The rows removed with one person, who has a wearable account and a patient id."""
    return erase(spark, folder, account, patient)[0]
