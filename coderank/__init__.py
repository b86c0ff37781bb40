"""coderank: rank code symbols and assemble code graphs as Spark DataFrame jobs.

The library reads the exported tables of a code-analysis tool (symbols with their
source text, the call/import graph, a two-level category layer, hand labels and the
outputs of earlier ranking runs) and turns them into:

* per-symbol static metrics and a heuristic importance ranking,
* a labelling sample, rule-based weak labels and a random-forest core classifier,
* report profiles (histograms, densities, correlations, browsing),
* reconciliation of earlier ranking outputs with their input,
* one layered, searchable dependency graph per codebase.

Sub-packages:

``sources``    explicit-schema readers and writers (Parquet tables, analysis JSON, CSV)
``functions``  native column expressions (text features, exact rounding, id parts)
``operators``  DataFrame -> DataFrame building blocks
``plans``      whole jobs: ``job(spark, tables_dir) -> DataFrame``
``streaming``  Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
