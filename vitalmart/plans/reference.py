"""Reference SQL (DuckDB dialect) stating what some jobs return, for testing them.

Each ``.sql`` file beside this module computes one job's result from the landed
tables, registered as views under their table names.  Tests run the SQL with
DuckDB and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# job name -> SQL file computing its result
REFERENCE_FILES = {
    "flatten_cycles": "cycles_flattened.sql",
    "upsert_last_wins": "cycles_last_wins.sql",
    "keep_latest_snapshot": "body_latest.sql",
    "interval_minutes": "sleep_intervals.sql",
    "patient_reference_id": "patient_references.sql",
    "pending_documents": "pending_documents.sql",
    "scan_report_files": "report_files_in_folder.sql",
}


def reference_sql(job: str) -> str:
    return (_HERE / REFERENCE_FILES[job]).read_text()


def all_reference_sql() -> dict[str, str]:
    return {job: reference_sql(job) for job in REFERENCE_FILES}
