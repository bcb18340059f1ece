"""vitalmart: Spark jobs for wearable and laboratory health records.

The package turns landed JSON feeds (sleep, recovery, workout, cycle, profile and
body records), FHIR lab resources and lab report documents into keyed raw tables,
staged views, incremental marts and a canonical identity-resolved layer, with data
quality checks along the way.  Every step is a DataFrame transformation, so the
same code runs on a laptop and on a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
