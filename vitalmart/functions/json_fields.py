"""Typed reads of JSON payload fields.

Payloads are parsed once into a VARIANT.  Each field is then read with its JSON
kind in view, so a missing key, a JSON null and a value of the wrong kind can be
told apart: the first two give NULL quietly, the last gives NULL and a
``bad_type`` reason for the quarantine table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitalmart.functions.times import ISO_INSTANT_PATTERN

UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$"

JSON_SPACE = " \t\r\n"

_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_payload(text: Column) -> Column:
    """Parse JSON text to a VARIANT; malformed text gives NULL."""
    return F.try_parse_json(text)


def with_parsed(df: DataFrame, text_col: str, name: str = "_doc") -> DataFrame:
    """Add the VARIANT parse of ``text_col`` as ``name``, parsed once per row.

    The parse goes through a one-element generator.  Predicates and projections
    above it then read the parsed value instead of the optimizer copying the
    parse into every expression (and every pushed-down filter) that uses it.
    """
    return df.select("*", F.explode(F.array(F.try_parse_json(F.col(text_col)))).alias(name))


def holds_one_object(text: Column) -> Column:
    """True when ``text`` is one JSON object, with nothing but JSON white space around it.

    Inside brackets, text after the object makes the array malformed or longer.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.ltrim(text, F.lit(JSON_SPACE)).startswith("{") & alone


def is_object_doc(text: Column, doc: Column) -> Column:
    """True when ``doc`` (the parse of ``text``) is a JSON object that makes up the whole text."""
    return F.coalesce(holds_one_object(text) & doc.isNotNull(), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when ``text`` is well-formed JSON whose top level is an object."""
    return F.coalesce(holds_one_object(text) & F.try_parse_json(text).isNotNull(), F.lit(False))


def json_path(path: str) -> str:
    """``score.strain`` -> ``$.score.strain``; numeric parts become array indexes."""
    parts = []
    for part in path.split("."):
        parts.append(f"[{part}]" if part.isdigit() else f".{part}")
    return "$" + "".join(parts)


def json_kind(doc: Column, path: str) -> Column:
    """JSON kind at ``path``: NULL when absent, ``VOID`` for JSON null, else a type name."""
    return F.schema_of_variant(F.variant_get(doc, json_path(path), "variant"))


def is_present(doc: Column, path: str) -> Column:
    """True when the key exists and holds something other than JSON null."""
    kind = json_kind(doc, path)
    return kind.isNotNull() & (kind != "VOID")


@dataclass(frozen=True)
class Field:
    """One typed column read from a payload.

    ``kind`` is one of ``long``, ``int``, ``double``, ``bool``, ``string``, ``uuid``
    or ``time``.  ``required`` fields give a ``missing`` reason when absent or null.
    """

    name: str
    path: str
    kind: str
    required: bool = False


def _kind_ok(kind: Column, field: Field) -> Column:
    if field.kind == "long":
        return kind.isin(*_INTEGER_KINDS)
    if field.kind == "int":
        return kind.isin(*_INTEGER_KINDS)
    if field.kind == "double":
        return kind.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    if field.kind == "bool":
        return kind == "BOOLEAN"
    if field.kind in ("string", "uuid", "time"):
        return kind == "STRING"
    raise ValueError(f"unknown field kind {field.kind!r}")


_READ_TYPE = {"long": "bigint", "int": "int", "double": "double", "bool": "boolean", "string": "string",
              "uuid": "string", "time": "string"}


def raw_read(doc: Column, field: Field) -> Column:
    """The value at the field's path cast to its read type, without the kind check."""
    return F.try_variant_get(doc, json_path(field.path), _READ_TYPE[field.kind])


def finish_value(kind: Column, raw: Column, field: Field) -> Column:
    """Typed value from a field's JSON kind and its raw read."""
    ok = _kind_ok(kind, field)
    value = F.when(ok, raw)
    if field.kind == "uuid":
        return F.when(value.rlike(UUID_PATTERN), F.lower(value))
    if field.kind == "time":
        return F.when(value.rlike(ISO_INSTANT_PATTERN), value.try_cast("timestamp"))
    return value


def typed_value(doc: Column, field: Field) -> Column:
    """The field's value in its Spark type, or NULL when absent, null or mistyped."""
    return finish_value(json_kind(doc, field.path), raw_read(doc, field), field)


def field_problem(doc: Column, field: Field) -> Column:
    """A quarantine reason for the field (``missing:``, ``bad_type:``, ``bad_time:``) or NULL."""
    kind = json_kind(doc, field.path)
    present = kind.isNotNull() & (kind != "VOID")
    value = typed_value(doc, field)
    if field.kind == "time":
        bad = F.when(present & value.isNull(), F.lit(f"bad_time:{field.path}"))
    else:
        bad = F.when(present & value.isNull(), F.lit(f"bad_type:{field.path}"))
    if field.required:
        return F.when(~present, F.lit(f"missing:{field.path}")).otherwise(bad)
    return bad


def object_text(doc: Column, path: str) -> Column:
    """JSON text of a non-empty object at ``path``; NULL when missing, null, ``{}`` or not an object."""
    sub = F.variant_get(doc, json_path(path), "variant")
    kind = F.schema_of_variant(sub)
    return F.when(kind.startswith("OBJECT<") & (kind != "OBJECT<>"), F.to_json(sub))


def sorted_reasons(*problems: Column) -> Column:
    """Distinct, sorted, non-NULL reasons as an array (empty when the record passes)."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*problems))))


_SPARK_TYPE = {"long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "bool": T.BooleanType(),
               "string": T.StringType(), "uuid": T.StringType(), "time": T.StringType()}


def _nested_schema(fields: list[Field], leaf) -> T.StructType:
    tree: dict = {}
    for f in fields:
        node = tree
        parts = f.path.split(".")
        for part in parts[:-1]:
            node = node.setdefault(part, {})
        node[parts[-1]] = leaf(f)

    def build(node: dict) -> T.StructType:
        return T.StructType([T.StructField(k, build(v) if isinstance(v, dict) else v) for k, v in node.items()])

    return build(tree)


def typed_schema(fields: list[Field]) -> T.StructType:
    """Nested schema reading each field in its Spark type (wrong JSON kinds parse to NULL)."""
    return _nested_schema(fields, lambda f: _SPARK_TYPE[f.kind])


_TEXT_KINDS = ("string", "uuid", "time")


def presence_schema(fields: list[Field]) -> T.StructType:
    """The same nested schema with leaves that tell what a key holds: text fields as VARIANT, others as text."""
    return _nested_schema(fields, lambda f: T.VariantType() if f.kind in _TEXT_KINDS else T.StringType())


def strict_objects(text: Column, schema: T.StructType) -> Column:
    """Parse JSON text as an array that holds its one object; the array is NULL, empty or longer for anything else.

    Inside the brackets, single quotes and text after the object make the JSON malformed.
    """
    return F.from_json(F.when(F.rtrim(text, F.lit(JSON_SPACE)).endswith("}"), F.concat(F.lit("["), text, F.lit("]"))), T.ArrayType(schema),
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def is_present_leaf(leaf: Column, field: Field) -> Column:
    """Whether a key holds a value other than JSON null, from its leaf in the presence schema."""
    return leaf.isNotNull() & ~F.is_variant_null(leaf) if field.kind in _TEXT_KINDS else leaf.isNotNull()


def checked_text(value: Column, leaf: Column, field: Field) -> Column:
    """``value``, but NULL where a text field holds another JSON kind."""
    return F.when(F.schema_of_variant(leaf) == "STRING", value) if field.kind in _TEXT_KINDS else value


def finish_typed(value: Column, field: Field) -> Column:
    """Final value from a leaf parsed in its Spark type: UUIDs checked and lower-cased, times parsed."""
    if field.kind == "uuid":
        return F.when(value.rlike(UUID_PATTERN), F.lower(value))
    if field.kind == "time":
        return F.when(value.rlike(ISO_INSTANT_PATTERN), value.try_cast("timestamp"))
    return value


def problem_from_presence(present: Column, value: Column, field: Field) -> Column:
    """Quarantine reason from whether the key holds a value and the typed value read from it."""
    reason = "bad_time" if field.kind == "time" else "bad_type"
    bad = F.when(present & value.isNull(), F.lit(f"{reason}:{field.path}"))
    if field.required:
        return F.when(~present, F.lit(f"missing:{field.path}")).otherwise(bad)
    return bad


def non_empty_object_text(text: Column) -> Column:
    """JSON text of an object unless it is ``{}``; NULL for anything else."""
    trimmed = F.trim(text)
    return F.when(trimmed.startswith("{") & ~trimmed.rlike(r"^\{\s*\}$"), text)
