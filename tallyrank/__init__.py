"""tallyrank: ranking and counting jobs over key,value text, K-headed value
lists, nested news documents and watched-folder file streams, written as
Spark DataFrame and Structured Streaming plans.

Layout:

* ``functions``  -- Column -> Column helpers (trimming, number checks,
  marker slices, line formatting).
* ``sources``    -- readers and writers for tables, text folders and
  document collections.
* ``operators``  -- DataFrame -> DataFrame building blocks (parsing,
  aggregation, ranking, extraction, sketches).
* ``plans``      -- ready queries of the form ``f(spark, base_dir)`` over the
  standard tables, and end-to-end jobs with explicit input/output folders.
* ``streaming``  -- file-stream readers and the running-count jobs.
"""

__version__ = "0.1.0"
