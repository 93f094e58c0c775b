"""Ready queries ``f(spark, base_dir)`` over the tables in ``base_dir``
(``scores``, ``lists``, ``news``, ``spool``, ``pairs``, ``events``,
``streams``), each with a DuckDB statement of its expected result where SQL
can state it, and the text-folder jobs (``jobs``)."""
