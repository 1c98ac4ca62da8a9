"""End-to-end jobs.  Each public function taking ``(spark, source_dir)``
reads the raw tables under ``source_dir`` and returns one result table."""
