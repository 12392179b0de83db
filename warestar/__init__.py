"""warestar: turn flat retail sales exports into a checked star-schema warehouse on Spark.

The package is organised the way the work flows:

* ``sources``   - typed readers for the staged tables and a parser for raw CSV export lines.
* ``functions`` - column expressions (name splitting, money rounding, repeatable GUIDs).
* ``operators`` - reusable DataFrame operators (gap-free sequence keys, de-duplication,
  key checks, connected components).
* ``plans``     - the warehouse build, integrity checks, profiling, access audits, sales
  reports, sketches and models, each a function of ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the export load, the access audit and the
  monthly sales totals.
"""

__version__ = "0.1.0"
