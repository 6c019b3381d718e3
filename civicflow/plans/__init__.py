"""Named jobs.  Each takes ``(spark, tables_dir)``, reads the stored tables
under ``tables_dir`` and returns its result as a DataFrame."""
