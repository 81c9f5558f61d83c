"""The jobs: cleaning, reports, audits, models, publishing and feed ingest, each ``(spark, source_dir)``."""
