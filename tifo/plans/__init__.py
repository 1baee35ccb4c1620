"""The named jobs. Each public job is a function of ``(spark, tables_root)``
that reads the tables under ``tables_root`` and returns a DataFrame; the
DataFrame-level operators they are built from are public too."""
