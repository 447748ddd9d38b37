"""Named jobs. Each is a function of ``(spark, tables_dir, **parameters)``
that reads the delivered tables under ``tables_dir`` and returns a DataFrame;
jobs with outputs also write them under the session's shared folder."""
