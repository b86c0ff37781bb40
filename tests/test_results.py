"""Results that depend on odd codebases: a single record, a name made of digits, an id recorded more than once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from coderank.plans import graph


@pytest.fixture(scope="module")
def numbered_dir(spark, small_dir, tmp_path_factory):
    """The small tables with codebases renamed to numbers that begin with zeros."""
    folder = tmp_path_factory.mktemp("numbered")
    for table in ("graph_nodes", "graph_edges", "categories", "subcategories", "c2_relationships", "cross_relationships", "node_updates"):
        rows = spark.read.parquet(f"{small_dir}/{table}.parquet")
        name = F.format_string("%05d", F.crc32(F.col("dataset").cast("binary")) % 1000)
        rows.withColumn("dataset", name).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def test_numeric_codebase_names_stay_as_they_are(spark, numbered_dir):
    named = spark.read.parquet(f"{numbered_dir}/graph_nodes.parquet").select("dataset").distinct().collect()
    found = graph.build_code_graph(spark, numbered_dir)
    assert dict(found.dtypes)["dataset"] == "string"
    assert {r["dataset"] for r in named} <= {r["dataset"] for r in found.select("dataset").distinct().collect()}
