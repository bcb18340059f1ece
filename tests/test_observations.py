import json

from vitalmart.operators import observations as obs


def _feed(spark, payloads):
    """Made-up FHIR lab resources for the test."""
    rows = [(i + 1, 20250101, None, "Observation", p if isinstance(p, str) else json.dumps(p))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "seq bigint, batch_id bigint, received_at timestamp, resource_type string, "
                                       "payload string")


def test_observation_rules(spark):
    feed = _feed(spark, [
        {"id": ""},
        {"subject": {"reference": "Patient/a/b"}, "id": "o1",
         "code": {"text": "T", "coding": [{"code": "c1", "system": "s", "display": "D1"}, {"code": "c2"}]},
         "effectiveDateTime": "", "issued": "2024-01-02T03:04:05Z",
         "referenceRange": [{"low": {"value": 1}, "high": {"value": 2}}, {"low": {"value": 9}}],
         "interpretation": [{"coding": [{"code": "H"}]}], "valueQuantity": {"value": 95, "unit": "mg"}},
        {"id": "o2", "subject": {"reference": "Group/1"}, "valueQuantity": None, "valueString": None,
         "valueCodeableConcept": {"text": "x"}, "interpretation": {"coding": [{"code": "L"}]}},
        {"id": "o3", "code": {"text": "T", "coding": [{"code": "c"}]}, "valueCodeableConcept": {}},
    ])
    rows = {r.id: r for r in obs.flatten_observations(feed).collect()}
    assert set(rows) == {"o1", "o2", "o3"}
    o1 = rows["o1"]
    assert (o1.patient_id, o1.code, o1.code_display, o1.value_num, o1.unit, o1.reference_low, o1.reference_high,
            o1.abnormal_flag) == ("a/b", "c1", "D1", 95.0, "mg", 1.0, 2.0, None)
    assert o1.effective_datetime.isoformat().startswith("2024-01-02T03:04:05")
    o2 = rows["o2"]
    assert (o2.patient_id, o2.value_num, o2.value_text, o2.abnormal_flag) == (None, None, None, "L")
    o3 = rows["o3"]
    assert (o3.code_display, o3.value_text) == (None, "")
