"""Prebuilt jobs over a retail data directory, each a function of ``(spark, data_dir)``.

The data directory is read-only and contains one ``<name>.parquet`` per input. Jobs that write tables
return the data read back from them. They use a new warehouse under ``spark.checkpoint.dir``, unless
they accept a ``warehouse`` argument and one is passed.

Where a job can be expressed in plain SQL, ``sql/<job>.sql`` holds the reference query, and the tests
compare the two results.
"""
