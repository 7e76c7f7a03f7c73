"""scoutlens: scouting-assessment analytics on Apache Spark.

Scouts watch matches and score players on a catalog of attributes, then give a
verdict (``average``, ``highlighted`` or ``below_average``). This package turns
those long score tables into clean, current scores, joins them to verdicts,
profiles them, reshapes them into standardized player features, and compares
binary classifiers under stratified cross-validation, all as DataFrame jobs.

Layout:

* ``sources``    - table schemas, loaders and the raw export-file parser
* ``functions``  - reusable column expressions (label text, score grid, text
  rendering, null-safe keys)
* ``operators``  - DataFrame -> DataFrame building blocks (dedupe, pivot,
  scaling, exact ranks, folds, metrics, neighbours, correlations)
* ``ml``         - classifiers trained as distributed Spark jobs
* ``plans``      - the named jobs, each a function of ``(spark, data_dir)``
* ``streaming``  - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
