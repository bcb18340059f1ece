"""Typed views of landed wearable records, one per resource.

Each resource is described once by a list of fields.  The same description
drives the flattened columns and the quarantine reasons, so both come out of one
projection.  All resources can be typed in one pass over the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalmart.functions.json_fields import (
    Field,
    checked_text,
    finish_typed,
    is_present_leaf,
    non_empty_object_text,
    presence_schema,
    problem_from_presence,
    sorted_reasons,
    strict_objects,
    typed_schema,
)

# Known feed resources and the raw table each one loads.
RAW_TABLE_OF = {
    "profile": "user_basic_profile",
    "body": "user_body_measurement",
    "cycles": "cycles",
    "sleeps": "sleeps",
    "recoveries": "recoveries",
    "workouts": "workouts",
}

ACTIVITY_RESOURCES = ("cycles", "sleeps", "recoveries", "workouts")

# Column holding each raw table's key.
KEY_OF = {
    "profile": "user_id",
    "cycles": "id",
    "sleeps": "id",
    "recoveries": "cycle_id",
    "workouts": "id",
}

_SLEEP_NEEDED = ("baseline_milli", "need_from_sleep_debt_milli", "need_from_recent_strain_milli",
                 "need_from_recent_nap_milli")
_STAGE_INTS = ("disturbance_count", "sleep_cycle_count")
_STAGE_LONGS = ("total_awake_time_milli", "total_in_bed_time_milli", "total_no_data_time_milli",
                "total_rem_sleep_time_milli", "total_light_sleep_time_milli",
                "total_slow_wave_sleep_time_milli")
_ZONES = ("zone_zero_milli", "zone_one_milli", "zone_two_milli", "zone_three_milli",
          "zone_four_milli", "zone_five_milli")

FIELDS: dict[str, list[Field]] = {
    "profile": [
        Field("user_id", "user_id", "long", True),
        Field("email", "email", "string", True),
        Field("first_name", "first_name", "string", True),
        Field("last_name", "last_name", "string", True),
    ],
    "body": [
        Field("height_meter", "height_meter", "double"),
        Field("weight_kilogram", "weight_kilogram", "double"),
        Field("max_heart_rate", "max_heart_rate", "int"),
    ],
    "cycles": [
        Field("id", "id", "long", True),
        Field("user_id", "user_id", "long", True),
        Field("start", "start", "time"),
        Field("end", "end", "time"),
        Field("score_state", "score_state", "string"),
        Field("cycle_strain", "score.strain", "double"),
        Field("cycle_kilojoule", "score.kilojoule", "double"),
        Field("cycle_average_heart_rate", "score.average_heart_rate", "int"),
        Field("cycle_max_heart_rate", "score.max_heart_rate", "int"),
    ],
    "sleeps": [
        Field("id", "id", "uuid", True),
        Field("cycle_id", "cycle_id", "long"),
        Field("user_id", "user_id", "long"),
        Field("start", "start", "time"),
        Field("end", "end", "time"),
        Field("nap", "nap", "bool"),
        Field("score_state", "score_state", "string"),
        Field("sleep_respiratory_rate", "score.respiratory_rate", "double"),
        Field("sleep_efficiency_percentage", "score.sleep_efficiency_percentage", "double"),
        Field("sleep_consistency_percentage", "score.sleep_consistency_percentage", "double"),
        Field("sleep_performance_percentage", "score.sleep_performance_percentage", "double"),
        *[Field(f"sleep_needed_{f}", f"score.sleep_needed.{f}", "long") for f in _SLEEP_NEEDED],
        *[Field(f"sleep_stage_{f}", f"score.stage_summary.{f}", "int") for f in _STAGE_INTS],
        *[Field(f"sleep_stage_{f}", f"score.stage_summary.{f}", "long") for f in _STAGE_LONGS],
    ],
    "recoveries": [
        Field("cycle_id", "cycle_id", "long", True),
        Field("sleep_id", "sleep_id", "uuid"),
        Field("user_id", "user_id", "long"),
        Field("score_state", "score_state", "string"),
        Field("recovery_score_value", "score.recovery_score", "double"),
        Field("recovery_resting_heart_rate", "score.resting_heart_rate", "double"),
        Field("recovery_hrv_rmssd_milli", "score.hrv_rmssd_milli", "double"),
        Field("recovery_spo2_percentage", "score.spo2_percentage", "double"),
        Field("recovery_skin_temp_celsius", "score.skin_temp_celsius", "double"),
        Field("recovery_user_calibrating", "score.user_calibrating", "bool"),
    ],
    "workouts": [
        Field("id", "id", "uuid", True),
        Field("v1_id", "v1_id", "long"),
        Field("user_id", "user_id", "long"),
        Field("sport_name", "sport_name", "string"),
        Field("start", "start", "time"),
        Field("end", "end", "time"),
        Field("score_state", "score_state", "string"),
        Field("workout_strain", "score.strain", "double"),
        Field("workout_kilojoule", "score.kilojoule", "double"),
        Field("workout_average_heart_rate", "score.average_heart_rate", "int"),
        Field("workout_max_heart_rate", "score.max_heart_rate", "int"),
        Field("workout_percent_recorded", "score.percent_recorded", "double"),
        Field("workout_distance_meter", "score.distance_meter", "double"),
        Field("workout_altitude_gain_meter", "score.altitude_gain_meter", "double"),
        Field("workout_altitude_change_meter", "score.altitude_change_meter", "double"),
        *[Field(z, f"score.zone_durations.{z}", "long") for z in _ZONES],
    ],
}

HAS_SCORE = {"cycles", "sleeps", "recoveries", "workouts"}

# Where ``score`` sits among the flattened columns (after these fields).
_SCORE_AFTER = {"cycles": "score_state", "sleeps": "score_state", "recoveries": "score_state",
                "workouts": "score_state"}


def value_columns(resource: str) -> list[str]:
    """Flattened column names of a resource in table order (``score`` included)."""
    names: list[str] = []
    for field in FIELDS[resource]:
        names.append(field.name)
        if resource in HAS_SCORE and field.name == _SCORE_AFTER[resource]:
            names.append("score")
    return names


ARRIVAL_COLUMNS = ("seq", "batch_id", "fetched_at", "account_id")


def typed_feed(records: DataFrame, resources: Sequence[str] = tuple(RAW_TABLE_OF)) -> DataFrame:
    """Landed records of the given resources, typed in one pass over the feed.

    Besides the arrival columns, ``raw`` and the quarantine ``reasons`` there is one struct for each resource (named
    after it, exact case), filled for its own records only; ``of_resource`` unpacks it.  ``is_object`` tells whether
    the payload is a JSON object; rows that are not carry the sole reason ``bad_json`` and NULL values.  The payload
    is parsed twice: once with each field in its Spark type (a wrongly typed value parses to NULL) and once with
    leaves that tell whether the key holds a value and, for text fields, its JSON kind.  A field is flagged when it
    is present but does not read.  A ``score`` that is no object is flagged too.
    """
    step = records.filter(F.col("resource").isin(*resources)).select(*ARRIVAL_COLUMNS, "resource", F.col("payload").alias("raw"))
    own = {r: F.col("resource") == r for r in resources}
    payload = {r: F.when(own[r], F.col("raw")) for r in resources}
    step = step.select(
        "*", F.when(F.col("resource").isin(*HAS_SCORE), F.get_json_object("raw", "$.score")).alias("_score"),
        *[strict_objects(payload[r], schema(FIELDS[r])).alias(f"_{name}_{r}")
          for r in resources for name, schema in (("typed", typed_schema), ("held", presence_schema))])
    one = {r: (F.size(f"_held_{r}") == 1) & F.get(f"_held_{r}", F.lit(0)).isNotNull() for r in resources}
    step = step.select("*", F.coalesce(*[F.when(own[r], one[r]) for r in resources], F.lit(False)).alias("is_object"),
                       *[F.get(f"_{name}_{r}", F.lit(0)).alias(f"_{leaf}_{r}")
                         for r in resources for name, leaf in (("typed", "value"), ("held", "leaf"))])
    values, reasons = [], []
    for r in resources:
        columns, problems = _read_fields(r)
        values.append(F.when(own[r], F.struct(*[columns[name].alias(name) for name in value_columns(r)])).alias(r))
        reasons.append(F.when(own[r], sorted_reasons(*problems)))
    found = F.when(~F.col("is_object"), F.array(F.lit("bad_json"))).otherwise(F.coalesce(*reasons))
    cols = [*map(F.col, ARRIVAL_COLUMNS), F.col("resource"), *values, F.col("raw"), found.alias("reasons"), F.col("is_object")]
    # keep later filters on ``reasons`` from re-evaluating every field
    return step.select(F.explode(F.array(F.struct(*cols))).alias("_t")).select("_t.*")


def _read_fields(resource: str) -> tuple[dict[str, Column], list[Column]]:
    """Value of each flattened column, and the possible reasons to reject a record, from its parsed payload."""
    fields = FIELDS[resource]
    leaves = {f.name: F.col(f"_leaf_{resource}.{f.path}") for f in fields}
    values = {f.name: finish_typed(checked_text(F.col(f"_value_{resource}.{f.path}"), leaves[f.name], f), f) for f in fields}
    problems = [problem_from_presence(is_present_leaf(leaves[f.name], f), values[f.name], f) for f in fields]
    if resource in HAS_SCORE:
        values["score"] = non_empty_object_text(F.col("_score"))
        problems.append(F.when(~F.ltrim("_score").startswith("{"), F.lit("bad_type:score")))
    return values, problems


def of_resource(typed: DataFrame, resource: str) -> DataFrame:
    """The records of one resource with their flattened columns, ``raw``, ``reasons`` and ``is_object``."""
    return typed.filter(F.col("resource") == resource).select(*ARRIVAL_COLUMNS, f"{resource}.*", "raw", "reasons", "is_object")


def by_resource(typed: DataFrame, resources: Sequence[str] = tuple(RAW_TABLE_OF)) -> dict[str, DataFrame]:
    return {r: of_resource(typed, r) for r in resources}


def typed_records(records: DataFrame, resource: str) -> DataFrame:
    """Every record of one resource, typed (see ``typed_feed``)."""
    return of_resource(typed_feed(records, [resource]), resource)


def flattened(records: DataFrame, resource: str) -> DataFrame:
    """Flattened rows of a resource: JSON-object payloads only, no deduplication."""
    return typed_records(records, resource).filter("is_object")


def valid(records: DataFrame, resource: str) -> DataFrame:
    """Flattened rows that pass every record rule."""
    return typed_records(records, resource).filter(F.size("reasons") == 0)
