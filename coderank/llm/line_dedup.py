"""Removal of lines that repeat earlier ones, exactly or nearly, by an exact set-similarity join.

A line is the set of its runs of five words; a shorter line is compared as a whole. Characters of scripts written without spaces
count as words. Two sets whose Jaccard similarity is 0.8 or more must share one
of their rarest members, so only those are joined on. What counts is whether any earlier line is similar: each line is compared
with the first lines that share a member with it, then with the next ones, eight times as many in every round, and leaves at
its first match. A passage copied ten thousand times thus takes a few comparisons for each copy, not one with every other.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coderank.llm.common import read_columns, written

RUN_WORDS = 5
SIMILARITY = 0.8

#: Words are parted by white space, and characters of scripts written without spaces from what follows and precedes them.
#: Those scripts lie in the two ranges; looking up the script of every character takes long.
_UNSPACED = (r"[\x{E00}-\x{1FFF}\x{2E80}-\x{10FFFF}&&"
             r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]]")
_SPACE = r"[\s\x{85}\p{Z}]"
_ANY_BREAK = rf"{_SPACE}++|(?<={_UNSPACED})(?!{_SPACE})|(?<!{_SPACE})(?={_UNSPACED})"

#: How often runs of words occur is counted by hash in so many places. A run that a large share of all lines has stands out.
RARITY_PLACES = 1 << 16

#: How many times more lines each round compares with than the one before.
WIDER = 8

#: A member is its rarity in the upper bits and its hash in these.
_HASH = (1 << 54) - 1


def words_in(line: str) -> Column:
    """The words of a line in lower case, in their order."""
    lowered = F.lower(line)
    # Most lines have no such characters, and looking for breaks around them takes long.
    return F.array_remove(F.when(lowered.rlike(_UNSPACED), F.split(lowered, _ANY_BREAK)).otherwise(F.split(lowered, f"{_SPACE}++")), "")


def has_words(line: str) -> Column:
    """Whether a line is more than white space."""
    return F.col(line).rlike(rf"[^\s\x{{85}}\p{{Z}}]")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def run_at(words: Column, at: Column) -> Column:
    """The hash of the run of words that starts at a place; ``words`` holds the hashes of a line's words."""
    return F.xxhash64(*(F.get(words, at + k) for k in range(RUN_WORDS)))


def place_of(run: Column) -> Column:
    return run.bitwiseAND(F.lit(RARITY_PLACES - 1)).cast("int")


def word_hashes(lines: DataFrame) -> DataFrame:
    """``(doc_id, at, words)``: the hashes of the words of each line that has any.

    A shorter line is filled up to one run with zeros, so that it equals only lines of the same words.
    """
    hashes = F.transform(words_in("line"), lambda word: F.xxhash64(word))
    filled = bound(hashes, lambda own: F.concat(own, F.array_repeat(F.lit(0).cast("long"), F.greatest(RUN_WORDS - F.size(own), F.lit(0)))))
    return lines.where(has_words("line")).select("doc_id", "at", filled.alias("words"))


def rarity(lines: DataFrame) -> Column:
    """For each place of a run's hash, eight times the binary logarithm of how often its runs occur.

    Any order of the runs gives the same result, so this only decides how many lines have to be compared.
    """
    starts = word_hashes(lines).select("words", F.explode(F.sequence(F.lit(0), F.size("words") - RUN_WORDS)).alias("start"))
    places = starts.groupBy(place_of(run_at(F.col("words"), F.col("start"))).alias("place")).count().collect()
    levels = {row["place"]: round(8 * math.log2(row["count"])) for row in places}
    return F.split(F.lit(",".join(str(levels.get(i, 0)) for i in range(RARITY_PLACES))), ",").cast("array<long>")


def runs(words: Column) -> Column:
    """The hashes of all runs of a line, repeats included."""
    return F.transform(F.slice(words, F.lit(1), F.size(words) - RUN_WORDS + 1), lambda _, at: run_at(words, at))


def members(words: Column, rare: Column) -> Column:
    """The hashes of a line's runs as a sorted set, the rarest first."""
    def ranked(run: Column) -> Column:
        return F.shiftleft(F.get(rare, place_of(run)), 54).bitwiseOR(run.bitwiseAND(F.lit(_HASH)))

    return F.sort_array(F.array_distinct(F.transform(runs(words), ranked)))


def lines_of(docs: DataFrame) -> DataFrame:
    """``(doc_id, at, line)``: every line of every document that has an id, with its place."""
    return docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))


def first_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, at, worded)``: where each different line comes first, by ``doc_id`` and place.

    Upper and lower case are the same. Lines are ``worded`` if they have words; blank lines part paragraphs, so each stays.
    """
    worded = has_words("line")
    same = [F.when(worded, F.xxhash64(F.lower("line"), F.lit(salt))).otherwise(F.col(own)) for salt, own in ((1, "doc_id"), (2, "at"))]
    lines = lines_of(docs).select("doc_id", "at", worded.alias("worded"), same[0].alias("same"), same[1].alias("too"))
    return lines.groupBy("worded", "same", "too").agg(F.min(F.struct("doc_id", "at")).alias("first")).select("first.*", "worded")


def unlike_earlier(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """The rows of ``lines`` that are not similar to any line before them, exactly as a comparison of all pairs finds them."""
    rare = rarity(lines_of(docs))

    def rarest(own: Column) -> Column:
        n = F.size(own)
        return F.struct(n.alias("n"), F.slice(own, F.lit(1), n - F.ceil(SIMILARITY * n).cast("int") + 1).alias("members"))

    prefixes = word_hashes(lines_of(docs)).select("doc_id", "at", bound(members(F.col("words"), rare), rarest).alias("rarest"))
    prefixes = prefixes.join(lines.where("worded").select("doc_id", "at"), ["doc_id", "at"])
    group = Window.partitionBy("member")
    shared = prefixes.select("doc_id", "at", "rarest.n", F.posexplode("rarest.members").alias("place", "member"))
    shared = shared.withColumns({"rank": F.row_number().over(group.orderBy("doc_id", "at")), "size": F.count(F.lit(1)).over(group)})
    shared = written(shared.where("size > 1").drop("size"))
    involved = shared.groupBy("doc_id").agg(F.collect_set("at").alias("places"))
    own_lines = bound(F.split("text", "\n"), lambda own: F.transform("places", lambda at: F.struct(at.alias("at"), F.get(own, at).alias("line"))))
    sets = docs.select("doc_id", "text").join(involved, "doc_id").select("doc_id", F.inline(own_lines))
    short = F.array_distinct(F.transform(runs(F.col("words")), lambda run: run.bitwiseAND(F.lit((1 << 31) - 1)).cast("int")))
    sets = written(word_hashes(sets).select("doc_id", "at", short.alias("members")))
    largest = shared.agg(F.max("rank")).first()[0] or 0
    left = shared
    start, width = 1, WIDER // 2
    while start < largest:
        found = written(_similar(left.where(F.col("rank") > start), shared.where(F.col("rank").between(start, start + width - 1)), sets))
        left = left.join(found, ["doc_id", "at"], "left_anti")
        lines = lines.join(found, ["doc_id", "at"], "left_anti")
        start, width = start + width, width * WIDER
    return lines


def _similar(later: DataFrame, earlier: DataFrame, sets: DataFrame) -> DataFrame:
    """The later lines that are similar to one of the earlier ones they share a member with.

    Before the sets are compared, their sizes must allow the similarity, and so must what follows the shared member in both:
    similar sets have a first member in common, and before it they share nothing.
    """
    a, b = later.alias("a"), earlier.alias("b")
    need = SIMILARITY / (1 + SIMILARITY) * (F.col("a.n") + F.col("b.n"))
    most = F.least(F.col("a.n") - F.col("a.place"), F.col("b.n") - F.col("b.place"))
    pairs = a.join(b, F.col("a.member") == F.col("b.member")).where(
        (F.struct("b.doc_id", "b.at") < F.struct("a.doc_id", "a.at")) & (F.least("a.n", "b.n") >= SIMILARITY * F.greatest("a.n", "b.n")) & (most >= need - 1e-9))
    pairs = pairs.select("a.doc_id", "a.at", F.col("b.doc_id").alias("other_id"), F.col("b.at").alias("other_at")).distinct()
    pairs = pairs.join(sets, ["doc_id", "at"])
    others = sets.select(F.col("doc_id").alias("other_id"), F.col("at").alias("other_at"), F.col("members").alias("others"))
    common = F.size(F.array_intersect("members", "others"))
    pairs = pairs.join(others, ["other_id", "other_at"])
    return pairs.where(common >= SIMILARITY * (F.size("members") + F.size("others") - common) - 1e-9).select("doc_id", "at").distinct()


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without lines that repeat an earlier line of any document; the first of similar lines stays.

    All rows and columns stay; a document of which no line is left has an empty text, and a null text stays null. Rows with
    the same ``doc_id`` count as one document. A document without ``doc_id`` is left as it is.
    """
    lines = written(first_lines(docs))
    kept = unlike_earlier(docs, lines).groupBy(F.col("doc_id").alias("kept_id")).agg(F.sort_array(F.collect_list("at")).alias("kept_lines"))
    text = bound(F.split(docs["text"], "\n"), lambda own: F.array_join(F.transform(F.coalesce(kept["kept_lines"], F.array()), lambda at: F.get(own, at)), "\n"))
    text = F.when(docs["doc_id"].isNull() | docs["text"].isNull(), docs["text"]).otherwise(text)
    joined = docs.join(kept, docs["doc_id"] == kept["kept_id"], "left")
    return joined.select(*(text.alias("text") if name == "text" else docs[f"`{name}`"] for name in docs.columns))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text of each document without the lines that an earlier document, or the document itself, already has."""
    return remove_repeated_lines(read_columns(spark, tables_dir, "documents", "doc_id", "text"))
