"""What counts as a JSON object is the same for wearable records, lab resources and API pages.  All payloads are made up."""

import pytest
from pyspark.sql import functions as F

from vitalmart import schemas
from vitalmart.operators import observations
from vitalmart.operators.records import typed_records
from vitalmart.session import prepare
from vitalmart.sources import api_pages

# text around and inside an object with the given fields, and whether it still is one object
SHAPES = {"{%s}": True, " \t{%s}\r\n": True, "{%s} x": False, "{%s}{}": False, "{%s},{}": False, "[{%s}]": False, "{%s": False, "{%s}}": False}


@pytest.fixture(autouse=True)
def settings(spark):
    prepare(spark)


def test_wearable_records(spark):
    rows = [(i, 1, None, 7, "cycles", shape % '"id": 1, "user_id": 2, "user_id": 3') for i, shape in enumerate(SHAPES)]
    got = {r["seq"]: (r["reasons"], r["user_id"] if not r["reasons"] else None) for r in typed_records(spark.createDataFrame(rows, schemas.WEARABLE_RECORDS), "cycles").collect()}
    assert got == {i: ([], 3) if good else (["bad_json"], None) for i, good in enumerate(SHAPES.values())}


@pytest.mark.parametrize("kind, flatten", [("Observation", observations.flatten_observations), ("Patient", observations.flatten_patients)])
def test_lab_resources(spark, kind, flatten):
    rows = [(i, 1, None, kind, shape % '"id": "a", "id": "b"') for i, shape in enumerate(SHAPES)]
    got = {r["seq"]: r["id"] for r in flatten(spark.createDataFrame(rows, schemas.LAB_FEED)).collect()}
    assert got == {i: "b" for i, good in enumerate(SHAPES.values()) if good}


def test_api_pages(spark):
    rows = [(str(i), 7, "cycles", None, shape % '"records": [{"id": 1}]') for i, shape in enumerate(SHAPES)]
    pages = api_pages.page_records(spark.createDataFrame(rows, schemas.API_PAGES))
    assert {r["file_name"] for r in pages.collect()} == {str(i) for i, good in enumerate(SHAPES.values()) if good}


def test_only_fields_that_are_read_reject_an_observation(spark):
    rows = [(1, 1, None, "Observation", '{"id": "a", "code": {"text": 5}}'), (2, 1, None, "Observation", '{"id": "b", "valueString": 5}')]
    typed = observations.typed_observations(spark.createDataFrame(rows, schemas.LAB_FEED))
    assert {r["id"]: r["reasons"] for r in typed.collect()} == {"a": [], "b": ["bad_type:valueString"]}
