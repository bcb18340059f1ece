"""FHIR lab resources: patients and observations as typed rows with quarantine reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalmart.functions.json_fields import (
    Field,
    field_problem,
    is_object_doc,
    is_present,
    json_kind,
    object_text,
    sorted_reasons,
    typed_value,
    with_parsed,
)
from vitalmart.functions.keys import patient_reference_id
from vitalmart.functions.times import iso_timestamp

OBSERVATION_COLUMNS = [
    "seq", "batch_id", "id", "patient_id", "code", "code_system", "code_display",
    "effective_datetime", "value_num", "value_text", "unit", "reference_low", "reference_high",
    "abnormal_flag", "raw",
]

# Read by the canonical layer only, so its kind does not decide whether a record loads.
_CODE_TEXT = Field("code_text", "code.text", "string")
_STRING_FIELDS = [
    Field("subject_reference", "subject.reference", "string"),
    Field("code", "code.coding.0.code", "string"),
    Field("code_system", "code.coding.0.system", "string"),
    Field("code_display", "code.coding.0.display", "string"),
    _CODE_TEXT,
    Field("unit", "valueQuantity.unit", "string"),
    Field("value_string", "valueString", "string"),
    Field("concept_text", "valueCodeableConcept.text", "string"),
    Field("interpretation_code", "interpretation.coding.0.code", "string"),
]
_NUMBER_FIELDS = [
    Field("quantity_value", "valueQuantity.value", "double"),
    Field("reference_low", "referenceRange.0.low.value", "double"),
    Field("reference_high", "referenceRange.0.high.value", "double"),
]


def _text(doc: Column, path: str) -> Column:
    return typed_value(doc, Field("_", path, "string"))


def typed_observations(feed: DataFrame) -> DataFrame:
    """Observation resources with non-empty ids as typed rows plus quarantine ``reasons``.

    Value columns follow key presence: a non-empty ``valueQuantity`` object wins,
    then a ``valueString`` key (even when null), then ``valueCodeableConcept``.
    """
    rows = with_parsed(feed.filter(F.col("resource_type") == "Observation"), "payload")
    rows = rows.filter(is_object_doc(F.col("payload"), F.col("_doc")))
    doc = F.col("_doc")
    rows = rows.withColumn("id", _text(doc, "id")).filter(F.col("id").isNotNull() & (F.col("id") != ""))

    effective = _text(doc, "effectiveDateTime")
    use_effective = effective.isNotNull() & (effective != "")
    chosen_name = F.when(use_effective, F.lit("effectiveDateTime")).otherwise(F.lit("issued"))
    chosen_text = F.when(use_effective, effective).otherwise(_text(doc, "issued"))
    chosen_kind = F.when(use_effective, json_kind(doc, "effectiveDateTime")).otherwise(json_kind(doc, "issued"))

    quantity = object_text(doc, "valueQuantity")
    has_quantity = quantity.isNotNull()
    has_string = F.variant_get(doc, "$.valueString", "variant").isNotNull()
    has_concept = F.variant_get(doc, "$.valueCodeableConcept", "variant").isNotNull()
    interpretation_is_object = json_kind(doc, "interpretation").startswith("OBJECT")

    vals = {f.name: typed_value(doc, f) for f in _STRING_FIELDS + _NUMBER_FIELDS}
    value_num = F.when(has_quantity, vals["quantity_value"])
    unit = F.when(has_quantity, vals["unit"])
    value_text = (
        F.when(has_quantity, F.lit(None).cast("string"))
        .when(has_string, vals["value_string"])
        .when(has_concept, F.coalesce(vals["concept_text"], F.lit("")))
    )
    time_present = chosen_kind.isNotNull() & (chosen_kind != "VOID")
    time_value = iso_timestamp(chosen_text)
    time_problem = F.when(time_present & time_value.isNull(), F.concat(F.lit("bad_time:"), chosen_name))
    type_problems = [field_problem(doc, f) for f in _STRING_FIELDS + _NUMBER_FIELDS if f is not _CODE_TEXT]

    typed = rows.select(
        "seq", "batch_id", "received_at", "id",
        patient_reference_id(vals["subject_reference"]).alias("patient_id"),
        vals["code"].alias("code"),
        vals["code_system"].alias("code_system"),
        vals["code_display"].alias("code_display"),
        time_value.alias("effective_datetime"),
        value_num.alias("value_num"),
        value_text.alias("value_text"),
        unit.alias("unit"),
        vals["reference_low"].alias("reference_low"),
        vals["reference_high"].alias("reference_high"),
        F.when(interpretation_is_object, vals["interpretation_code"]).alias("abnormal_flag"),
        F.col("payload").alias("raw"),
        vals["subject_reference"].alias("subject_reference"),
        vals["code_text"].alias("code_text"),
        is_present(doc, "code.coding.0").alias("has_coding"),
        sorted_reasons(time_problem, *type_problems).alias("reasons"),
    )
    # keep later filters on ``reasons`` from re-reading every field
    return typed.select(F.explode(F.array(F.struct(*typed.columns))).alias("_t")).select("_t.*")


def flatten_observations(feed: DataFrame) -> DataFrame:
    """One typed row per Observation resource with a non-empty id; no deduplication."""
    return typed_observations(feed).select(*OBSERVATION_COLUMNS)


def flatten_patients(feed: DataFrame) -> DataFrame:
    """Patient resources with a non-empty string id, payload kept in ``raw``."""
    rows = with_parsed(feed.filter(F.col("resource_type") == "Patient"), "payload")
    rows = rows.filter(is_object_doc(F.col("payload"), F.col("_doc")))
    doc = F.col("_doc")
    return (rows.select("seq", "batch_id", "received_at", _text(doc, "id").alias("id"),
                        F.col("payload").alias("raw"))
            .filter(F.col("id").isNotNull() & (F.col("id") != "")))
