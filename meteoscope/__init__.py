"""Climate comparison of many cities, built on Spark DataFrames.

The package lands raw weather observations and daily archives, deduplicates and
upserts them, models them as a star schema and derives per-city indicators.

Layout:

* ``functions`` - column-level rules (calendar parts, climate category, stability).
* ``sources`` - readers for landed tables, snapshot files and API payloads.
* ``operators`` - DataFrame-to-DataFrame transformations.
* ``plans`` - each published table or report wired from the landed tables,
  plus publishing and the daily job.
* ``streaming`` - the incremental, restartable forms of the loading jobs.
"""

__version__ = "0.1.0"
