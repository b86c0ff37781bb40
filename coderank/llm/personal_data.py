"""Personal data, and the words that give it away.

Addresses and numbers are found by their form. Each value found is a protected entity. A word that stands in the lines of one
entity and hardly anywhere else reveals it even when the entity itself is blacked out. How much it reveals is the
pointwise mutual information of the two, as a share of the information in the entity. Words above a threshold are marked
in every text, also where the entity is not named.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coderank.llm.common import read_columns, stored

#: A word is marked if it reveals so large a share of an entity, and at least so large a share of its lines hold the entity.
REVEALED = 0.8
OWN_LINES = 0.5

#: So many lines are added to those of each word, with entities as frequent in them as in all lines: a word seen once proves less.
ADDED_LINES = 1

#: Hashes of revealing words are noted in so many numbers of 64 bits, to pass over most other words before the join.
NOTED = 1 << 15

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_WORD = r"\p{L}++"
_WORD_BREAK = r"[^\p{L}]+"


def _passes_luhn(found: Column) -> Column:
    """Whether the check digit of a number is right: every second digit from the end counts twice."""
    digits = F.split(F.reverse(F.regexp_replace(found, "[ -]", "")), "")
    worth = F.transform(F.filter(digits, lambda d: d != ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(worth, F.lit(0), lambda total, w: total + w - F.when(w > 9, 9).otherwise(0)) % 10 == 0


def _digits(found: Column) -> Column:
    return F.length(F.regexp_replace(found, "[^0-9]", ""))


#: For each kind: a character that every match holds, its form, and what a match must fulfil besides. Where a run of characters could be tried from each
#: of its places, the form says that a match begins with the run or where the last match ended.
KINDS: dict[str, tuple[str, str, Callable[[Column], Column]]] = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda found: F.lit(True)),
    "ip": (".", r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
           lambda found: found.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")),
    "card": ("", r"[0-9](?:[ -]?[0-9])++", lambda found: F.when(_digits(found).between(16, 19), _passes_luhn(found)).otherwise(False)),
    "phone": ("+", r"\+[0-9][ ().0-9-]+[0-9]", lambda found: _digits(found).between(8, 15)),
}


def matches(text: Column, form: Column, fulfils: Callable[[Column], Column], kind: str, sign: str = "") -> Column:
    """All matches from left to right that fulfil a condition: an array of kind, start, end (exclusive) and value.

    Places are counted in characters: each match begins after all matches before it and all text between them.
    """
    found = F.regexp_extract_all(text, form, F.lit(0))
    between = F.slice(F.split(text, form, -1), 1, F.size(found))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>").alias("kept"))

    def step(done: Column, pair: Column) -> Column:
        begin = done["at"] + F.length(pair["between"])
        end = begin + F.length(pair["found"])
        own = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), pair["found"].alias("value"))
        return F.struct(end.alias("at"), F.when(fulfils(pair["found"]), F.array_append(done["kept"], own)).otherwise(done["kept"]).alias("kept"))

    pairs = F.arrays_zip(between.alias("between"), found.alias("found"))
    return F.when(F.contains(text, F.lit(sign)) & F.rlike(text, form), F.aggregate(pairs, start, step, lambda done: done["kept"])).otherwise(start["kept"])


def personal_data_in(text: Column) -> Column:
    """All addresses and numbers in a text, in the order of kinds and places."""
    return F.concat(*(matches(text, F.lit(form), fulfils, kind, sign) for kind, (sign, form, fulfils) in KINDS.items()))


def words_in(text: str) -> Column:
    """The different words of a text in lower case."""
    return F.array_distinct(F.transform(F.filter(F.split(text, _WORD_BREAK), lambda word: word != ""), F.lower))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, base, revealing)``: spans of personal data by its form, and of words that reveal it.

    Both are arrays of kind, start, end and value, in the order of kinds and places. A null text has neither.
    Equal texts have equal spans; repeated rows stay.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("doc_id", "text", F.length("text")))
    found = texts.select("doc_id", "text_key", "text", personal_data_in(F.col("text")).alias("base"))
    found = stored(found.withColumn("text", F.when(F.size("base") > 0, F.col("text"))))
    words = stored(revealing_words(found.where("text is not null").select("text"), docs))
    noted = noted_words(words)
    spans = matches(F.col("text"), F.lit(_WORD), lambda word: noted(F.lower(word)), "word")
    spans = texts.where(F.exists(F.split("text", _WORD_BREAK), lambda word: noted(F.lower(word)))).select("text_key", F.explode(spans).alias("span"))
    spans = spans.distinct().join(words, F.lower("span.value") == F.col("word"), "left_semi")
    marked = spans.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("span.start", "span"))).alias("spans"))
    marked = marked.select("text_key", F.col("spans.span").alias("revealing"))
    apart = F.filter(F.coalesce("revealing", F.array()), lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    return found.drop("text").join(marked, "text_key", "left").select("doc_id", "base", apart.alias("revealing"))


def revealing_words(texts: DataFrame, docs: DataFrame) -> DataFrame:
    """``(word)``: the words that reveal an entity. ``texts`` are those of ``docs`` that hold one.

    Probabilities are shares of all lines. Every entity takes part, also one that stands in a single line.
    """
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).select("line", F.array_distinct(personal_data_in(F.col("line"))["value"]).alias("values"))
    lines = stored(lines.where(F.size("values") > 0).select("values", words_in("line").alias("words")))
    entities = lines.select(F.explode("values").alias("value")).groupBy("value").agg(F.count(F.lit(1)).alias("n_value"))
    near = lines.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"))
    everywhere = docs.select(F.explode(F.split("text", "\n")).alias("line")).select(F.explode(words_in("line")).alias("word"))
    everywhere = everywhere.groupBy("word").agg(F.count(F.lit(1)).alias("n_word"))
    total = float(docs.agg(F.sum(F.size(F.split("text", "\n")))).first()[0] or 1)

    def given_word(n_both: str, by_chance: Column | float) -> Column:
        return (F.col(n_both) + ADDED_LINES * by_chance) / (F.col("n_word") + ADDED_LINES)

    possible = stored(near.join(everywhere, "word").where(given_word("n_near", 1.0) >= OWN_LINES).select("word", "n_word"))
    together = lines.select("values", F.explode("words").alias("word")).join(possible, "word")
    together = together.select("word", "n_word", F.explode("values").alias("value")).groupBy("word", "n_word", "value").agg(F.count(F.lit(1)).alias("n_both"))
    by_chance = F.col("n_value") / total
    given = given_word("n_both", by_chance)
    reveals = (given >= OWN_LINES) & (F.log2(given / by_chance) >= REVEALED * F.log2(1 / by_chance)) & (by_chance < 1)
    return together.join(entities, "value").where(reveals).select("word").distinct()


def noted_words(words: DataFrame) -> Callable[[Column], Column]:
    """A quick test that every one of ``words`` passes, and few others do."""
    def place(word: Column) -> Column:
        return F.xxhash64(word).bitwiseAND(F.lit(64 * NOTED - 1))

    numbers = words.select(place(F.col("word")).alias("place")).select(F.shiftright("place", 6).alias("number"), F.expr("shiftleft(1L, int(place & 63))").alias("bit"))
    bits = np.zeros(NOTED, dtype="<i8")
    for number, of_number in numbers.groupBy("number").agg(F.bit_or("bit")).collect():
        bits[number] = of_number
    noted = F.lit(bytearray(np.unpackbits(bits.view(np.uint8), bitorder="little").tobytes()))
    return lambda word: F.substring(noted, place(word).cast("int") + 1, F.lit(1)) == F.lit(bytearray(b"\1"))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; a revealing word is taken out."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        label = F.when(span["kind"] == "word", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.struct(F.greatest(span["end"], done["at"]).alias("at"), F.concat(done["text"], between, label).alias("text"))

    return F.aggregate(ordered, start, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many addresses and numbers each document holds, and where they and the words that reveal them stand."""
    found = find_personal_data(read_columns(spark, tables_dir, "documents", "doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        listed(F.concat("base", "revealing")).alias("spans"))
