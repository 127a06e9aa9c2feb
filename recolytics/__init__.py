"""recolytics: event recommendations from an action log, built as Spark DataFrame jobs."""
