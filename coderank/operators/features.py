"""The twelve symbol features: four text features and eight syntax metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coderank.functions import text
from coderank.operators.syntax import SYNTAX_SCHEMA, syntax_struct

TEXT_FEATURES = ["loc", "keyword_matches", "one_liner", "has_type_annotations"]
SYNTAX_FEATURES = [f.name for f in SYNTAX_SCHEMA.fields if f.name != "parse_status"]
# Output order of the published scores table.
FEATURES = ["loc", "complexity", "num_funcs", "num_params", "num_calls", "num_returns",
            "num_assigns", "num_imports", "doc_len", "keyword_matches", "one_liner",
            "has_type_annotations"]
# Features that are min-max normalised (the two flags are not).
NORMALISED = ["loc", "complexity", "num_funcs", "num_params", "num_calls", "num_returns",
              "num_assigns", "num_imports", "doc_len", "keyword_matches"]


def with_text_features(df: DataFrame, code_col: str = "code") -> DataFrame:
    return df.withColumns(text.text_features(F.col(code_col)))


def spread_for_parsing(df: DataFrame, keys: list[str] = ("dataset", "ord")) -> DataFrame:
    """Deals rows evenly over all cores before the Python parser, however they lie in the input files.

    A file split may hold most rows of a table or none, so the number of splits does not tell how even they are. Rows
    equal in ``keys`` stay together, so copies can be removed afterwards without another shuffle. Several partitions
    for each core keep all of them busy when some source texts take longer.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(4 * cores, df.rdd.getNumPartitions()), *keys)


def with_syntax_metrics(df: DataFrame, code_col: str = "code", keep_status: bool = True) -> DataFrame:
    out = df.withColumn("_syntax", syntax_struct(F.coalesce(F.col(code_col), F.lit(""))))
    fields = [f.name for f in SYNTAX_SCHEMA.fields if keep_status or f.name != "parse_status"]
    return out.select(*[c for c in df.columns], *[F.col("_syntax")[f].alias(f) for f in fields])


def symbol_features(nodes: DataFrame, keep_code: bool = False, keep_status: bool = True,
                    dedupe_keys: list[str] | None = ("dataset", "ord")) -> DataFrame:
    """All twelve features for every row of ``nodes`` (columns pass through).

    A null code counts as empty text; the column itself is not changed. Features
    are computed before copies are removed, so the deduplicating shuffle carries
    only narrow numeric rows instead of the source text.
    """
    df = with_text_features(nodes)
    df = with_syntax_metrics(df, keep_status=keep_status)
    if not keep_code:
        df = df.drop("code")
    if dedupe_keys:
        df = df.dropDuplicates(list(dedupe_keys))
    return df
