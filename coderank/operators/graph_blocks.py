"""Values that travel along the links of many graphs at once until they come to rest.

:func:`numbered` deals vertices into blocks of bounded size: small graphs lie in one block whole, a large one is spread over several.
:func:`at_rest` brings the values inside every block to rest and sends what is new over the links that leave it, again and again
until nothing new is left. Links stay where they are, and only those between blocks cost a step.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coderank.session import checkpoint_root

#: About so many vertices make a block, and a graph takes one more block for each further so many.
BLOCK_VERTICES = 400_000

#: A vertex number holds its block above this bit.
BLOCK_BIT = 33

#: Set in the number of a vertex's twin, which lies in the same block and takes part with its own links.
TWIN = 1 << 32

#: Steps after which the state is written to the shared folder, so that a lost executor repeats no more than these.
WRITTEN_EVERY = 10


def numbered(vertices: DataFrame, block_vertices: int = BLOCK_VERTICES) -> tuple[DataFrame, int]:
    """``vertices`` ``(dataset, id)`` with a ``number`` each, and how many blocks there are."""
    spark = vertices.sparkSession
    checkpoint_root(spark)
    sizes = vertices.groupBy("dataset").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    blocks = max(spark.sparkContext.defaultParallelism, (sizes.agg(F.sum("n")).first()[0] or 0) // block_vertices + 1)
    parts = sizes.select("dataset", F.ceil(F.col("n") / block_vertices).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1)))
    block = F.pmod(F.xxhash64("dataset", part), F.lit(blocks)).cast("int")
    dealt = vertices.join(parts, "dataset", "left").select("dataset", "id", block.alias("block")).repartitionById(blocks, "block")
    return dealt.select("dataset", "id", F.monotonically_increasing_id().alias("number")).checkpoint(), blocks


def with_numbers(links: DataFrame, vertices: DataFrame) -> DataFrame:
    """``(source, target)`` as numbers of ``vertices``, for the links ``(dataset, source, target)`` between two of them."""
    for end in ("source", "target"):
        links = links.join(vertices.select("dataset", F.col("id").alias(end), F.col("number").alias(f"{end}_number")), ["dataset", end])
    return links.select(F.col("source_number").alias("source"), F.col("target_number").alias("target"))


@dataclass
class Block:
    """The vertices of a block in the order of their numbers, and the links that start there.

    Links inside the block join places in that order. The others lead to ``targets``, and ``slot`` says to which.
    """

    numbers: np.ndarray
    source: np.ndarray
    target: np.ndarray
    weight: np.ndarray
    leaving: np.ndarray
    leaving_weight: np.ndarray
    slot: np.ndarray
    targets: np.ndarray


class Least:
    """Each vertex takes the least of its own value and, for every link to it, the source's value plus the link's weight."""

    def __init__(self) -> None:
        self.nothing = np.iinfo(np.int64).max

    def settle(self, block: Block, values: np.ndarray, places: np.ndarray, news: np.ndarray) -> np.ndarray:
        np.minimum.at(values, places, news)
        before = None
        while before is None or (before != values).any():
            before = values.copy()
            np.minimum.at(values, block.target, before[block.source] + block.weight)
        return values

    def offers(self, block: Block, values: np.ndarray) -> np.ndarray:
        offered = np.full(len(block.targets), self.nothing)
        np.minimum.at(offered, block.slot, values[block.leaving] + block.leaving_weight)
        return offered

    def news(self, offered: np.ndarray, sent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return offered < sent, offered


class Total:
    """Each vertex takes its own value plus, for every link to it, the source's value times the link's weight.

    The weights of the links from a vertex add up to less than 1. Blocks keep back what is not more than ``unsent``.
    """

    #: What travels on inside a block until it is this small.
    SETTLED = 1e-9

    def __init__(self, unsent: float) -> None:
        self.nothing = 0.0
        self.unsent = unsent

    def settle(self, block: Block, values: np.ndarray, places: np.ndarray, news: np.ndarray) -> np.ndarray:
        added = np.bincount(places, news, len(values))
        while added.max(initial=0) > self.SETTLED:
            values = values + added
            added = np.bincount(block.target, added[block.source] * block.weight, len(values))
        return values

    def offers(self, block: Block, values: np.ndarray) -> np.ndarray:
        return np.bincount(block.slot, values[block.leaving] * block.leaving_weight, len(block.targets))

    def news(self, offered: np.ndarray, sent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return offered - sent > self.unsent, offered - sent


def _by_block(df: DataFrame, blocks: int) -> RDD:
    """``(block, columns)``: the columns of each block as arrays; the first one holds the numbers that tell the block."""
    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if held:
            columns = [column.to_numpy() for column in pa.Table.from_batches(held).columns]
            yield pa.RecordBatch.from_arrays([pa.array([int(columns[0][0]) >> BLOCK_BIT]), pa.array([pickle.dumps(columns)], pa.binary())], ["block", "columns"])

    dealt = df.repartitionById(blocks, F.shiftright(df.columns[0], BLOCK_BIT).cast("int")).mapInArrow(packed, "block long, columns binary")
    return dealt.rdd.map(lambda row: (row[0], pickle.loads(row[1]))).partitionBy(blocks)


def _meeting(blocks: int, *parts: RDD) -> RDD:
    """``(block, lists)``: for each block what every one of ``parts`` holds for it.

    The number of blocks is named, so parts that are already dealt by block stay where they are whatever the session's parallelism.
    """
    def marked(at: int) -> RDD:
        return parts[at].mapValues(lambda value: (at, value))

    def sorted_out(values: Iterable[tuple]) -> list[list]:
        lists = [[] for _ in numbers]
        for at, value in values:
            lists[at].append(value)
        return lists

    numbers = range(len(parts))
    return reduce(RDD.union, map(marked, numbers)).groupByKey(blocks).mapValues(sorted_out)


def _wired(number: int, numbers: np.ndarray, links: list[list[np.ndarray]]) -> Block:
    source, target, weight = links[0] if links else (np.array([], "i8"), np.array([], "i8"), np.array([], "i8"))
    source = np.searchsorted(numbers, source)
    inside = target >> BLOCK_BIT == number
    targets, slot = np.unique(target[~inside], return_inverse=True)
    return Block(numbers, source[inside], np.searchsorted(numbers, target[inside]), weight[inside], source[~inside], weight[~inside], slot, targets)


def at_rest(start: DataFrame, links: DataFrame, blocks: int, rule: Least | Total, twins: bool = False) -> DataFrame:
    """``(number, value)`` once nothing changes any more under ``rule``.

    ``start`` ``(number, value)`` has one row for every end of the ``links`` ``(source, target, weight)``. With ``twins`` each vertex
    has a twin there, and the result is ``(number, value, twin_value)``.
    """
    checkpoint_root(start.sparkSession)

    def wire(item: tuple) -> tuple:
        number, (begun, own_links) = item
        (numbers, values), order = (begun := list(begun)[0]), np.argsort(begun[0])
        return number, (_wired(number, numbers[order], list(own_links)), values[order])

    def step(block: Block, values: np.ndarray, sent: np.ndarray, mail: list) -> tuple:
        """The values at rest, what has been sent so far, and what is new for each other block."""
        numbers, news = (np.concatenate(part) for part in zip(*mail))
        values = rule.settle(block, values, np.searchsorted(block.numbers, numbers), news)
        offered = rule.offers(block, values)
        new, news = rule.news(offered, sent)
        targets, news = block.targets[new], news[new]
        to, first = np.unique(targets >> BLOCK_BIT, return_index=True)
        letters = list(zip(to.tolist(), zip(np.split(targets, first[1:]), np.split(news, first[1:])))) if len(to) else []
        return values, np.where(new, offered, sent), letters

    def begin(item: tuple) -> tuple:
        block, values = item
        return step(block, np.full_like(values, rule.nothing), np.full(len(block.targets), rule.nothing), [(block.numbers, values)])

    def go_on(item: tuple) -> tuple:
        held, states, mail = item
        values, sent, _ = states[0]
        return step(held[0][0], values, sent, mail) if mail else (values, sent, [])

    graph = _by_block(start, blocks).cogroup(_by_block(links, blocks), blocks).map(wire, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
    state, steps, before = graph.mapValues(begin).persist(StorageLevel.MEMORY_AND_DISK), 1, None
    while state.map(lambda item: len(item[1][2])).sum():
        if before is not None:
            before.unpersist()
        mail = state.flatMap(lambda item: item[1][2]).partitionBy(blocks)
        before, state = state, _meeting(blocks, graph, state, mail).mapValues(go_on).persist(StorageLevel.MEMORY_AND_DISK)
        steps += 1
        if steps % WRITTEN_EVERY == 0:
            state.checkpoint()

    def packed(item: tuple) -> tuple:
        _, (held, states) = item
        (block, _), (values, _, _) = list(held)[0], list(states)[0]
        return (pickle.dumps([block.numbers, values] if not twins else [block.numbers[:len(values) // 2], *np.split(values, 2)]),)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in pickle.loads(columns)], names)

    kind = dict(start.dtypes)["value"]
    names = ["number", "value", "twin_value"] if twins else ["number", "value"]
    schema = ", ".join(f"{name} {'bigint' if name == 'number' else kind}" for name in names)
    settled = start.sparkSession.createDataFrame(graph.cogroup(state, blocks).map(packed), "columns binary").mapInArrow(rows, schema).checkpoint()
    for kept in (graph, state, before):
        if kept is not None:
            kept.unpersist()
    return settled


# Ship this module's code with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
