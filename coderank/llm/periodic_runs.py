"""Stretches of text that repeat one sequence of words over and over, and texts with one copy of each.

A suffix automaton holds every phrase of a text, and its suffix links form a tree. Each word in turn recolours the
path from its prefix to the root with its own position. The colours that it paints over tell where each suffix ended
last; a suffix at least as long as the way back to that end lies in a repetition, which the next word either
continues or ends. Paths are recoloured as in link-cut trees, segment by segment, so a text of n words takes about
n log n steps whatever it repeats.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words, and its period fits into it at least this many times.
LEAST_WORDS = 24
LEAST_TIMES = 3

#: Different words that are numbered before the numbers start again.
NUMBERED = 500_000


def suffix_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix link and the longest phrase of each state, and the state of each prefix. State 0 is the empty phrase."""
    link, longest, follow, prefixes = [-1], [0], [{}], []
    last = 0
    for word in words:
        new = len(link)
        link.append(0)
        longest.append(longest[last] + 1)
        follow.append({})
        at, last = last, new
        while at >= 0 and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at >= 0:
            target = follow[at][word]
            if longest[target] > longest[at] + 1:
                part = len(link)
                link.append(link[target])
                longest.append(longest[at] + 1)
                follow.append(dict(follow[target]))
                link[target] = part
                while at >= 0 and follow[at].get(word) == target:
                    follow[at][word] = part
                    at = link[at]
                target = part
            link[new] = target
        prefixes.append(new)
    return link, longest, prefixes


def heavy_paths(link: list[int], longest: list[int]) -> list[int]:
    """The top state of the path that each state is on. Each path goes on to the child with most states below it."""
    order = np.argsort(longest, kind="stable").tolist()
    below = [1] * len(link)
    for state in reversed(order[1:]):
        below[link[state]] += below[state]
    heavy: dict[int, int] = {}
    for state in order[1:]:
        if below[state] > below[heavy.get(link[state], state)] or link[state] not in heavy:
            heavy[link[state]] = state
    top = list(range(len(link)))
    for state in order[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def runs_within(words: list[int], least_words: int, least_times: int) -> Iterator[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, in the order of their ends."""
    link, longest, prefixes = suffix_automaton(words)
    top = heavy_paths(link, longest)
    # For each path its coloured segments, the topmost last: the longest phrase in it and where that ended last.
    segments: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for end, state in enumerate(prefixes):
        newest = -1
        while state > 0:
            path, size = segments[top[state]], longest[state]
            seen = newest
            while path:
                length, before = path[-1]
                period = end - before
                # A colour goes on in the next path up; only its longest phrase counts.
                if before > seen:
                    common = min(length, size)
                    if common >= (least_times - 1) * period and common + period >= least_words and (
                            end + 1 == len(words) or words[end + 1] != words[end + 1 - period]):
                        yield end + 1 - common - period, common + period, period
                    newest = max(newest, before)
                if length > size:
                    break
                path.pop()
            path.append((size, end))
            state = link[top[state]]


def repeated_stretches(words: np.ndarray, least_words: int, least_times: int) -> Iterator[tuple[int, int]]:
    """Stretches ``(start, end)`` that hold all runs whole, and little else.

    Within a run every word lies in some phrase that recurs one period on or back. Such a phrase has at least
    ``least_words`` less a ``least_times``-th of them. Phrases are compared by hashes, so a stretch too many can
    come out, never one too few.
    """
    size = least_words - least_words // least_times
    if len(words) < least_words:
        return
    factor, inverse = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
    mixed = (words.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    sums = np.append(np.uint64(0), np.cumsum((mixed ^ mixed >> np.uint64(32)) * np.cumprod(np.full(len(words), factor))))
    phrases = (sums[size:] - sums[:-size]) * np.cumprod(np.full(len(sums) - size, inverse))
    order = np.argsort(phrases, kind="stable")
    near = np.flatnonzero((phrases[order[1:]] == phrases[order[:-1]]) & (np.diff(order) <= len(words) // least_times))
    if len(near):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        starts = np.union1d(order[near], order[near + 1])
        change[starts] += 1
        change[starts + size] -= 1
        inside = np.append(np.cumsum(change)[:-1] > 0, False)
        edges = np.flatnonzero(inside != np.roll(inside, 1)).tolist()
        yield from ((start, end) for start, end in zip(edges[::2], edges[1::2]) if end - start >= least_words)


def periodic_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of the numbered words, by start, then period."""
    return sorted((start + first, length, period)
                  for first, end in repeated_stretches(words, least_words, least_times)
                  for start, length, period in runs_within(words[first:end].tolist(), least_words, least_times))


def with_periodic_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed",
                       least_words: int = LEAST_WORDS, least_times: int = LEAST_TIMES) -> DataFrame:
    """``docs`` with the runs of each whole text and the text without the repetitions.

    ``runs`` is an array of ``(start, length, period)``, counted in words, by start, then period. A run is a stretch of
    at least ``least_words`` words that equal the word one ``period`` on, holds its smallest period at least
    ``least_times`` times and can't be made longer. ``collapsed`` joins the words by single spaces and leaves out those
    that come after the first period of a run. Words are what ASCII white space parts. A null or empty text has no runs and an empty
    ``collapsed``. Other columns stay, but for those that already have the new names, which are replaced.
    """

    @F.pandas_udf("starts array<long>, lengths array<long>, periods array<long>, kept binary")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        number: dict[bytes, int] = defaultdict(count().__next__)
        for texts in batches:
            rows = []
            for words in map(bytes.split, texts.fillna(b"")):
                if len(number) > NUMBERED:
                    number.clear()
                own = periodic_runs(np.fromiter(map(number.__getitem__, words), np.int64, len(words)), least_words, least_times)
                if own:
                    keep = np.ones(len(words), dtype=bool)
                    for start, length, period in own:
                        keep[start + period:start + length] = False
                    words = [words[at] for at in np.flatnonzero(keep).tolist()]
                rows.append((*(list(part) for part in (zip(*own) if own else ((), (), ()))), b" ".join(words)))
            yield pd.DataFrame(rows, columns=["starts", "lengths", "periods", "kept"])

    held = docs.select(F.struct("*").alias("row"), found(F.col(text).cast("binary")).alias("found"))
    rest = [F.col("row")[name].alias(name) for name in docs.columns if name not in (runs, collapsed)]
    zipped = F.arrays_zip(*(F.col(f"found.{name}s").alias(name) for name in ("start", "length", "period")))
    return held.select(*rest, zipped.alias(runs), F.col("found.kept").cast("string").alias(collapsed))


def _strongest(runs: Column) -> Column:
    """The run that holds its period most often; of equals the first, then that of the smallest period."""
    def order(one: Column, other: Column) -> Column:
        more = other["length"] * one["period"] - one["length"] * other["period"]
        return F.coalesce(*(F.nullif(F.signum(by), F.lit(0.0)) for by in (
            more, one["start"] - other["start"], one["period"] - other["period"])), F.lit(0.0)).cast("int")
    return F.get(F.array_sort(runs, order), F.lit(0))


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the strongest of them, and checksums of all runs and of the text without them."""
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return with_periodic_runs(docs.select("doc_id", "text")).withColumn("strongest", _strongest(F.col("runs"))).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
