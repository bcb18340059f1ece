"""Runnable jobs: each public function takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the landed input tables as Parquet (``wearable_records``,
``lab_feed``, ``api_pages``, ``report_files``, ``report_store``, ``identity_map``).
Tables a job writes go to a fresh run folder under ``spark.checkpoint.dir``.
"""
