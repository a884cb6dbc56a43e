"""Benchmark decontamination: short test items inside long documents.

A MinHash sketch of a whole document says little about an item a hundred times
shorter. So items are partitioned by size, and for each size class a document
is sketched in overlapping segments about twice as long as the items: any
occurrence lies within one segment and shares a good part of its shingles. An
equal minimum under any hash function makes a candidate pair, which is then
verified by the exact share of the item's shingles that the document contains.

An item of a few shingles is seldom the minimum of a block, so the shingles of
such items are looked up themselves, and none of these items is missed. Of the
others, with 64 functions, an item contained to 80% is missed with a
probability of less than 1e-6, and one contained whole with less than 1e-7.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.llm import texts

SHINGLE = 5
FUNCTIONS = 64
#: Shingles in a block of the smallest size class; each next class has twice as many.
SMALLEST = 16
#: An item fills at most this part of a block, which leaves room for inserted words.
FILL = 0.8
#: Items of at most so many shingles are found by the shingles themselves.
FEW = 4
#: Items whose sketches one pass over the documents carries: about 40 MB.
PASS_ITEMS = 40_000

_FACTORS = texts.mixed(np.arange(101, 101 + FUNCTIONS, dtype=np.uint64)) | np.uint64(1)


@dataclass
class ItemSketches:
    """The items of one pass: ids, exact shingle sets, per size class the sorted minima with their items, and the same of small items' shingles."""

    ids: list
    sets: list[np.ndarray]
    classes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    small: tuple[np.ndarray, np.ndarray, np.ndarray] | None


def _table(values: np.ndarray, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted values, their items, and a mark for every value's first 20 bits."""
    order = np.argsort(values)
    near = np.zeros(1 << 20, bool)
    near[values >> np.uint64(44)] = True
    return values[order], items[order], near


def sketch_items(ids: list, values: list[str | None]) -> ItemSketches:
    """Sketch each item with at least five words; shorter ones have no shingle, and cannot be told from ordinary speech."""
    grams = texts.shingles(texts.words(pa.array(values, pa.string())), SHINGLE, short=False)
    sets = [np.unique(grams[i]) for i in range(len(ids))]
    members: dict[int, list[int]] = {}
    for i, own in enumerate(sets):
        if len(own) > FEW:
            members.setdefault(max(0, int(np.ceil(np.log2(len(own) / FILL / SMALLEST)))), []).append(i)
    classes = {}
    for size, items in members.items():
        minima = np.concatenate([[(sets[i] * f).min() for f in _FACTORS] for i in items])
        classes[size] = _table(minima, np.repeat(items, FUNCTIONS))
    few = [i for i, own in enumerate(sets) if 0 < len(own) <= FEW]
    small = _table(np.concatenate([sets[i] for i in few]), np.repeat(few, [len(sets[i]) for i in few])) if few else None
    return ItemSketches(ids, sets, classes, small)


def _minima(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """(function, block) minima; long inputs are read in runs of blocks."""
    out = np.empty((FUNCTIONS, len(starts)), np.uint64)
    for at in range(0, len(starts), 4096):
        low, high = starts[at], starts[at + 4096] if at + 4096 < len(starts) else len(values)
        for k, f in enumerate(_FACTORS):
            out[k, at : at + 4096] = np.minimum.reduceat(values[low:high] * f, starts[at : at + 4096] - low)
    return out


def matches(column: pa.Array, items: ItemSketches, containment: float) -> list[tuple[int, int, float]]:
    """(row, item's index, share of the item's shingles in the row's text) from ``containment`` on."""
    grams = texts.shingles(texts.words(column), SHINGLE, short=False)
    if not len(grams.values):
        return []
    found: set[tuple[int, int]] = set()

    def look_up(table: tuple[np.ndarray, np.ndarray, np.ndarray], values: np.ndarray, rows: np.ndarray) -> None:
        known, item_of, _ = table
        low, high = np.searchsorted(known, values), np.searchsorted(known, values, side="right")
        for k in np.flatnonzero(high > low):
            found.update((int(rows[k]), int(i)) for i in item_of[low[k] : high[k]])

    if items.small:
        at = np.flatnonzero(items.small[2][grams.values >> np.uint64(44)])
        look_up(items.small, grams.values[at], np.searchsorted(grams.offsets, at, side="right") - 1)
    if items.classes:
        blocks = -(-np.diff(grams.offsets) // SMALLEST)
        owner = np.repeat(np.arange(len(column)), blocks)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        minima = _minima(grams.values, grams.offsets[owner] + number * SMALLEST)
    for size in range(max(items.classes, default=-1) + 1):
        if size:  # two neighbouring blocks of a text make one of the next class
            first = np.flatnonzero(number % 2 == 0)
            paired = np.append(owner[1:] == owner[:-1], False)[first]
            minima = np.where(paired, np.minimum(minima[:, first], minima[:, np.minimum(first + 1, len(owner) - 1)]), minima[:, first])
            owner, number = owner[first], number[first] // 2
        if size not in items.classes:
            continue
        # A segment is two neighbouring blocks, so its minimum is one of theirs: looking up blocks finds every segment's.
        function, block = np.nonzero(items.classes[size][2][minima >> np.uint64(44)])
        look_up(items.classes[size], minima[function, block], owner[block])
    out = []
    for row, item in sorted(found):
        share = float(np.isin(items.sets[item], grams[row]).mean())
        if share >= containment:
            out.append((row, item, share))
    return out


def _passes(items: DataFrame) -> Iterator[ItemSketches]:
    """Sketches of the items, as many at a time as one pass carries."""
    items = items.select("item_id", "text").where("text IS NOT NULL")
    count = items.count()
    rounds = -(-count // PASS_ITEMS)
    for k in range(rounds):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(rounds)) == k).collect()
        yield sketch_items([r["item_id"] for r in rows], [r["text"] for r in rows])


def find(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """(doc_id, item_id, containment): items whose five-word shingles a document holds to that part or more.

    Words are compared without regard to A-Z case. NULL and empty texts on
    either side match nothing, repeated rows give repeated pairs, empty tables
    none; ids may be NULL and other columns are ignored.
    """
    kinds = [d.select(c).schema[0].dataType.simpleString() for d, c in ((docs, "doc_id"), (items, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, containment double"
    out = docs.sparkSession.createDataFrame([], schema)
    for sketches in _passes(items):
        shared = docs.sparkSession.sparkContext.broadcast(sketches)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in texts.parts(batches):
                found = matches(part.column("text"), shared.value, containment)
                ids = pa.array([shared.value.ids[i] for _, i, _ in found], pa.int64() if kinds[1] == "bigint" else None)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array([r for r, _, _ in found], pa.int64())), ids, pa.array([c for _, _, c in found], pa.float64())], ["doc_id", "item_id", "containment"])

        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(search, schema))
    return out


def remove(docs: DataFrame, items: DataFrame, containment: float = 0.8) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no item to that part or more; see :func:`find`."""
    for sketches in _passes(items):
        shared = docs.sparkSession.sparkContext.broadcast(sketches)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for part in texts.parts(batches):
                clean = np.ones(len(part), bool)
                clean[[row for row, _, _ in matches(part.column("text"), shared.value, containment)]] = False
                yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
