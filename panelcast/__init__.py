"""panelcast: clean, profile and forecast monthly panel time series on Spark.

A panel holds one row per entity per period (here: dengue case reports per
municipality and month, with weather).  The package is organised as

* ``functions``  - column expressions (parsing, calendar parts, flags, metrics)
* ``sources``    - readers for delivered extract lines and manifests, and sinks
* ``operators``  - DataFrame -> DataFrame building blocks (cleaning, gap filling,
                   panel building, features, splits, profiles, evaluation)
* ``models``     - MLlib forest / boosted-tree fits and time-ordered tuning
* ``plans``      - end-to-end jobs taking ``(spark, tables_dir)``
* ``streaming``  - Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
