import datetime as dt
from vitalmart.plans.reports import ingest_reports
from vitalmart.plans.store import TableStore

# Made-up report text for the test; gaps of two or more spaces separate columns.
LINES = [
    ("GLUCOSE  95 mg/dL  65-99", 95.0, None, "mg/dL", None, 65.0, 99.0),
    ("LDL  130 mg/dL H  0 - 99", 130.0, None, "mg/dL", "H", 0.0, 99.0),
    ("IRON  20 µg/dL LO  50-180", 20.0, None, "µg/dL", "L", 50.0, 180.0),
    ("POTASSIUM  5.9 H  3.5-5.3", 5.9, None, "H", None, 3.5, 5.3),
    ("CRP  <0.3 mg/L  <1.0", 0.3, None, "mg/L", None, None, None),
    ("A1C  6.1%*  4.0-5.6", 6.1, None, "%", "*", 4.0, 5.6),
    ("PLATELETS  1,200  140-400", 1.0, None, None, None, 140.0, 400.0),
    ("WBC  4.5 x10E3/uL  3.8-10.8", 4.5, None, "x", None, 3.8, 10.8),
    ("TSH  5.1  H  0.4-4.5", 5.1, None, None, None, 0.4, 4.5),
    ("KETONES  NEGATIVE  NEGATIVE", None, "NEGATIVE", None, None, None, None),
    ("BASE EXCESS  -2.0  -2-2", None, "-2.0", None, None, None, None),
]


def _doc(spark, text: bytes, patient="p1"):
    return spark.createDataFrame([("abc", text, patient)], "sha256 string, pdf_data binary, patient_id string")


def test_all_pending_documents_give_results(spark):
    files = [(f"landing/reports/{i}.pdf", dt.datetime(2025, 7, 1), 9, f"T{i}  {i}  1-2".encode(), "p1") for i in range(501)]
    found = spark.createDataFrame(files, "path string, modified_at timestamp, length bigint, content binary, patient_id string")
    store = spark.createDataFrame([], "sha256 string, filename string, patient_id string, uploaded_at timestamp, "
                                      "parsed_at timestamp, metadata map<string,string>, pdf_data binary")
    out = ingest_reports(spark, store, found, None, TableStore(spark, label="all-pending"))
    assert out["produced"].count() == 501
    assert out["store"].filter("parsed_at is null").count() == 0
