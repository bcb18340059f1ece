"""Declared schemas of the landed inputs and of the tables the jobs write.

Inputs are always read with these schemas and never inferred, so an empty or
partial folder still yields a well-typed DataFrame.
"""

from __future__ import annotations

from pyspark.sql import types as T

WEARABLE_RECORDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("resource", T.StringType()),
    T.StructField("payload", T.StringType()),
])

API_PAGES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("account_id", T.LongType()),
    T.StructField("resource", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

LAB_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("resource_type", T.StringType()),
    T.StructField("payload", T.StringType()),
])

REPORT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("patient_id", T.StringType()),
])

DOCUMENT_STORE = T.StructType([
    T.StructField("sha256", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("parsed_at", T.TimestampType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    T.StructField("pdf_data", T.BinaryType()),
])

IDENTITY = T.StructType([
    T.StructField("internal_user_id", T.LongType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("source_user_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
])

PATIENT_CONTACTS = T.StructType([
    T.StructField("contact_id", T.LongType()),
    T.StructField("patient_id", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

INPUT_SCHEMAS = {
    "wearable_records": WEARABLE_RECORDS,
    "api_pages": API_PAGES,
    "lab_feed": LAB_FEED,
    "report_files": REPORT_FILES,
    "report_store": DOCUMENT_STORE,
    "identity_map": IDENTITY,
    "wearable_rescores": WEARABLE_RECORDS,
    "report_pdfs": REPORT_FILES,
    "patient_contacts": PATIENT_CONTACTS,
}

QUARANTINE = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("resource", T.StringType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
    T.StructField("batch_id", T.LongType()),
    T.StructField("payload", T.StringType()),
])

AUDIT = T.StructType([
    T.StructField("resource", T.StringType()),
    T.StructField("fetched", T.LongType()),
    T.StructField("loaded", T.LongType()),
    T.StructField("rejected", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("first_error", T.StringType()),
])
