"""The named jobs.  Every ``*_job(spark, root)`` reads the staged tables under
``root`` and returns its result as a DataFrame."""
