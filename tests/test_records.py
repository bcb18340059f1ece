"""Typed reads of landed records, one made-up payload per case."""

import pytest

from vitalmart.operators.records import typed_records


@pytest.fixture(scope="module")
def typed(spark):
    def run(resource, payloads):
        rows = spark.createDataFrame([(i, 1, None, 7, resource, p) for i, p in enumerate(payloads)],
                                     "seq long, batch_id long, fetched_at timestamp, account_id long, resource string, payload string")
        return typed_records(rows, resource).orderBy("seq").collect()
    return run


def test_text_fields_take_text_only(typed):
    names = '"first_name": "Ada", "last_name": "L"'
    rows = typed("profile", [f'{{"user_id": 1, "email": {v}, {names}}}' for v in ('"a@b.c"', "5", "true", '{"x": 1}', "null")])
    assert [r["email"] for r in rows] == ["a@b.c", None, None, None, None]
    assert [r["reasons"] for r in rows] == [[], *[["bad_type:email"]] * 3, ["missing:email"]]
    assert all(r["user_id"] == 1 and r["first_name"] == "Ada" for r in rows)


def test_payload_must_be_one_json_object(typed):
    rows = typed("cycles", [None, "", "null", "5", "[1]", "{'id': 3}", '{"id": 4} trailing', '{"id": 4}]', '{"id": 4}, {"id": 5}', '{"id": 6'])
    assert [(r["is_object"], r["reasons"]) for r in rows] == [(False, ["bad_json"])] * 10


def test_numbers_and_scores_are_checked(typed):
    rows = typed("cycles", [f'{{"id": 1, "user_id": 2, "score": {v}}}' for v in (
        '{"strain": 3}', '{"strain": "NaN"}', '{"average_heart_rate": 61.5}', '"pending"', "[1]", "{}", "null")])
    assert [r["cycle_strain"] for r in rows] == [3.0, *[None] * 6]
    assert [r["reasons"] for r in rows] == [
        [], ["bad_type:score.strain"], ["bad_type:score.average_heart_rate"], ["bad_type:score"], ["bad_type:score"], [], []]
    assert [r["score"] is None for r in rows] == [False] * 3 + [True] * 4
