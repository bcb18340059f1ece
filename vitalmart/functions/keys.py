"""Hashed surrogate keys and reference parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitalmart.functions.times import pg_timestamp_text


def vital_key_text(user_id: Column, metric: Column, measure_time: Column) -> Column:
    """``<user>-<metric>-<time>`` with the user empty when NULL."""
    return F.concat(
        F.coalesce(user_id.cast("string"), F.lit("")),
        F.lit("-"),
        F.coalesce(metric, F.lit("")),
        F.lit("-"),
        F.coalesce(pg_timestamp_text(measure_time), F.lit("")),
    )


def lab_key_text(patient_id: Column, collected_at: Column, code: Column) -> Column:
    """``<patient>-<time or na>-<code or na>`` with the patient empty when NULL."""
    return F.concat(
        F.coalesce(patient_id, F.lit("")),
        F.lit("-"),
        F.coalesce(pg_timestamp_text(collected_at), F.lit("na")),
        F.lit("-"),
        F.coalesce(code, F.lit("na")),
    )


def md5_hex(text: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of ``text``."""
    return F.md5(text.cast("binary"))


def patient_reference_id(reference: Column) -> Column:
    """Everything after a leading ``Patient/`` (case-sensitive), else NULL."""
    return F.when(reference.startswith("Patient/"), F.substring(reference, F.lit(9), F.length(reference)))
