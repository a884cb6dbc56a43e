"""Exact Jaccard self-join of documents on word shingles with PartEnum signatures.

Documents whose shingle sets have a Jaccard similarity of at least a threshold
differ in few shingles for their size. Sets are tagged by size band, so that
similar ones share a tag; per tag the shingle domain is partitioned, each part
into three sub-parts, and every choice of two sub-parts gives a
signature: a hash of the set's shingles in them. With more than half as many parts as
shingles may differ, some parts hold at most one difference, and the signatures
that leave out its sub-part are equal. A signature that covers few shingles is
shared by chance, so each set drops those it can spare: some equal signature
always covers more. So no similar pair is missed, and few others meet.

Copies of one set are a class and count once. The documents behind one
signature form the group of a hub, the first among them. A group is compared by
sketches first: the sets' shingles counted in bins, more for larger sets, whose
differences can only be fewer than those of the sets, so they rule out pairs
safely. What they leave forms families, in which components are grown from bit-marked whole sets.
Neither step lists pairs, and a group or family larger than a task should hold
is cut into slices that are compared two by two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermesh.llm import graphs, texts
from ordermesh.llm.texts import Ragged
from ordermesh.sources import sinks

#: Sub-parts of a part of the shingle domain; a signature leaves out one.
SUBPARTS = 3
#: Possible differences for each part beyond those that the guarantee needs; more parts let sets drop more signatures.
SPARED = 16
#: Bins of the smallest sketch, and shingles of a bin in larger ones.
BINS, BIN_SHINGLES = 256, 4
#: Sketches of a group, each of up to ``SKETCH_BYTES``, and shingles of a family, that one task compares.
GROUP_SKETCHES, SKETCH_BYTES, FAMILY_SHINGLES = 3_000, 4_096, 3_000_000
#: Tasks over which the rows of a large group are spread while it is cut.
PLACES = 16
#: Distinct sets a task remembers in order to give the signatures of copies once.
REMEMBERED = 1_000_000


def shingle_sets(column: pa.Array, size: int) -> Ragged:
    """Each text's distinct shingles, sorted."""
    grams = texts.shingles(texts.words(column), size)
    sets = [np.unique(grams[i]) for i in range(len(column))]
    return Ragged(np.concatenate([np.zeros(0, np.uint64), *sets]), np.cumsum([0, *map(len, sets)]))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return totals[offsets[1:]] - totals[offsets[:-1]]


def set_hashes(sets: Ragged) -> np.ndarray:
    """One hash of each whole set."""
    return texts.mixed(_sums(texts.mixed(sets.values), sets.offsets) + np.diff(sets.offsets).astype(np.uint64)).view(np.int64)


def size_bands(percent: int, largest: int) -> np.ndarray:
    """The last size of each band; similar sets lie in the same or in neighbouring bands."""
    ends = [1]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, (ends[-1] + 1) * 100 // percent))
    return np.array([*ends, max(ends[-1] + 1, (ends[-1] + 1) * 100 // percent)])


def signatures(sets: Ragged, percent: int) -> Ragged:
    """Every set's signatures. Sets so small that only equal ones are similar have none.

    A similar set leaves at least ``equal`` parts of a set with one difference
    or none. So of the parts, ordered by the fewest shingles that a signature of
    theirs covers, one of the first ``equal`` or a later one has an equal
    signature, and the set drops signatures that cover less than the last of
    those. The other set drops by its own bound; the lower of the two holds for both.
    """
    sizes = np.diff(sets.offsets)
    bands = size_bands(percent, int(sizes.max(initial=1)))
    own = np.searchsorted(bands, sizes)
    found, owners = [], []
    spread = texts.mixed(sets.values + np.uint64(0x5851F42D4C957F2D))
    for step in (0, 1):
        tag = own + step
        # |a ^ b| <= (1 - t) / (1 + t) * (|a| + |b|), and no size exceeds the band's last
        differing = (100 - percent) * 2 * bands[tag] // (100 + percent)
        parts = np.where((differing > 0) & (sizes > 0), differing // 2 + 1 + differing // SPARED, 0)
        first = np.concatenate([[0], np.cumsum(parts)])
        text = np.repeat(np.arange(len(sizes)), np.where(parts > 0, sizes, 0))
        h = spread[np.repeat(parts > 0, sizes)]
        part = (h >> np.uint64(32)).astype(np.int64) % parts[text]
        sub = (h & np.uint64(0xFFFFFFFF)).astype(np.int64) % SUBPARTS
        place = (first[text] + part) * SUBPARTS + sub
        sums = np.zeros(first[-1] * SUBPARTS, np.uint64)
        np.add.at(sums, place, texts.mixed(h))
        sums = sums.reshape(-1, SUBPARTS)
        held = np.bincount(place, minlength=first[-1] * SUBPARTS).reshape(-1, SUBPARTS)
        covered = held.sum(1)[:, None] - held
        owner = np.repeat(np.arange(len(sizes)), parts)

        fewest = covered.min(1)
        partner = np.minimum(sizes * 100 // percent, bands[tag])
        equal = parts - (100 - percent) * (sizes + partner) // (100 + percent) // 2
        ordered = fewest[np.lexsort((fewest, owner))]
        signed = parts > 0
        least = np.zeros(len(sizes), np.int64)
        least[signed] = ordered[(first[:-1] + equal - 1)[signed]]
        kept = covered >= least[owner][:, None]

        tagged = ((tag[owner] << 32) + (np.arange(first[-1]) - first[owner]) * SUBPARTS)[:, None] + np.arange(SUBPARTS)
        found.append(texts.mixed(sums.sum(1, dtype=np.uint64)[:, None] - sums + texts.mixed(tagged.astype(np.uint64)))[kept])
        owners.append(np.repeat(owner, kept.sum(1)))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return Ragged(np.concatenate(found)[order], np.searchsorted(owner[order], np.arange(len(sizes) + 1)))


def sketches(sets: Ragged) -> Ragged:
    """Every set's number of shingles in each bin, 255 at most; a set has a power of two of bins."""
    sizes = np.diff(sets.offsets)
    bits = np.ceil(np.log2(np.maximum(sizes / BIN_SHINGLES, BINS))).astype(np.uint64)
    offsets = np.concatenate([[0], np.cumsum(1 << bits.astype(np.int64))])
    bins = (sets.values >> np.repeat(np.uint64(64) - bits, sizes)).astype(np.int64)
    counts = np.bincount(np.repeat(offsets[:-1], sizes) + bins, minlength=offsets[-1])
    return Ragged(np.minimum(counts, 255).astype(np.uint8), offsets)


def folded(drawn: list[bytes]) -> np.ndarray:
    """Sketches as rows of equal length, that of the smallest."""
    width = min(map(len, drawn))
    return np.stack([np.minimum(np.frombuffer(x, np.uint8).reshape(width, -1).sum(1, dtype=np.int64), 255).astype(np.uint8) for x in drawn])


def sketched_families(drawn: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the index of one that stands for all that links could lead to, judged by sketches."""
    roots, left = np.full(len(sizes), -1), np.arange(len(sizes))
    for seed in range(len(sizes)):
        if roots[seed] >= 0:
            continue
        roots[seed] = seed
        queue = [seed]
        while queue:
            own = queue.pop()
            left = left[roots[left] < 0]
            if not len(left):
                break
            allowed = (100 - percent) * (sizes[left] + sizes[own]) // (100 + percent)
            fits = np.flatnonzero(np.abs(sizes[left] - sizes[own]) <= allowed)
            larger, smaller = np.maximum(drawn[left[fits]], drawn[own]), np.minimum(drawn[left[fits]], drawn[own])
            near = left[fits[(larger - smaller).sum(1, dtype=np.int64) <= allowed[fits]]]
            roots[near] = seed
            queue += near.tolist()
    return roots


def _sliced(rows: DataFrame, group: str, weight: Column, most: int) -> DataFrame:
    """Adds (low, high), the pair of slices that a task compares; a group of one slice has the pair (0, 0)."""
    large = rows.groupBy(group).agg(F.ceil(F.sum(weight) / most).alias("slices")).where("slices > 1")
    large = large.withColumn("place", F.explode(F.expr(f"sequence(0L, {PLACES - 1}L)")))
    cut = rows.withColumn("place", F.pmod(F.xxhash64("set"), F.lit(PLACES))).join(large, [group, "place"], "left")
    cut = cut.withColumn("slice", F.pmod(F.xxhash64("set", F.lit(PLACES)), "slices"))
    others = F.expr("CASE WHEN slices IS NULL THEN array(0L) ELSE filter(sequence(0L, slices - 1), s -> s <> slice) END")
    return cut.withColumn("other", F.explode(others)).select(*rows.columns, F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"))


def grown_components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of a set that stands for its component of links; exact, and without listing pairs."""
    sizes = np.array([len(s) for s in sets])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(int(flat.max()) + 1, bool)
    roots = np.full(len(sets), -1)
    left, left_flat, left_starts = np.arange(len(sets)), flat, starts
    for seed in range(len(sets)):
        if roots[seed] >= 0:
            continue
        roots[seed] = seed
        queue = [seed]
        while queue:
            own = queue.pop()
            if (roots[left] < 0).sum() * 2 < len(left):  # leave out what has been reached
                left = left[roots[left] < 0]
                if not len(left):
                    break
                left_flat = np.concatenate([flat[starts[i] : starts[i] + sizes[i]] for i in left])
                left_starts = np.cumsum(sizes[left]) - sizes[left]
            members = flat[starts[own] : starts[own] + sizes[own]]
            marked[members] = True
            shared = np.add.reduceat(marked[left_flat], left_starts, dtype=np.int64)
            marked[members] = False
            near = left[(roots[left] < 0) & (100 * shared >= percent * (sizes[left] + sizes[own] - shared))]
            roots[near] = seed
            queue += near.tolist()
    return roots


def join(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Words are runs of characters other than space, tab and line ends, A-Z
    lower-cased. A text's set holds its distinct shingles of ``size`` words; with
    fewer words, the whole sequence. Two documents are linked when their sets'
    Jaccard similarity is at least ``percent`` in a hundred; ``component_id`` is
    the smallest doc_id reachable by links, itself included. NULL, empty and
    blank texts have 0 shingles and no links. Every row is a document of its
    own: rows that share a doc_id are linked only by their texts, and a row with
    a NULL doc_id links others as any row does. A component without any doc_id has NULL.
    Repeated rows are copies; an empty table gives no rows; other columns are ignored.
    """
    sinks.work_root(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text")).withColumn("row", F.xxhash64("doc_id", "text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.parts(batches):
            sets = shingle_sets(part.column("text"), size)
            n = np.diff(sets.offsets)
            own = sketches(sets)
            drawn = pa.array([own[i].tobytes() for i in range(len(own))], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("row"), pa.array(n, pa.int64()), pa.array(set_hashes(sets), mask=n == 0), drawn], ["doc_id", "row", "n_shingles", "set", "sketch"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in texts.parts(batches):
            sets = shingle_sets(part.column("text"), size)
            hashes = set_hashes(sets)
            own = signatures(sets, percent)
            if len(seen) > REMEMBERED:
                seen.clear()
            new = np.array([h not in seen and not seen.add(h) for h in hashes.tolist()], bool)
            counts = np.diff(own.offsets)
            keep = np.repeat(new, counts)
            yield pa.RecordBatch.from_arrays([pa.array(own.values[keep].view(np.int64)), pa.array(np.repeat(hashes, counts)[keep])], ["signature", "set"])

    def hubs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted; the first set of each signature is its hub."""
        signature, hub = None, None
        for batch in batches:
            if not len(batch):
                continue
            s, member = (batch.column(i).to_numpy() for i in range(2))
            begins = np.append(True, s[1:] != s[:-1])
            run = np.cumsum(begins) - 1
            first = member[begins]
            if s[0] == signature:
                first[0] = hub
            hub_of = first[run]
            signature, hub = s[-1], first[-1]
            other = hub_of != member
            both = np.stack([np.concatenate([member[other], hub_of[other]]), np.tile(hub_of[other], 2)], 1)  # a hub belongs to its group
            pairs = np.unique(both, axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["set", "hub"])

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in texts.parts(batches):
            wanted = part.column("set").to_pylist()
            if len(seen) > REMEMBERED:
                seen.clear()
            part = part.filter(pa.array([s not in seen and not seen.add(s) for s in wanted], pa.bool_()))  # repeated rows
            sets = shingle_sets(part.column("text"), size)
            yield pa.RecordBatch.from_arrays([part.column("set"), Ragged(sets.values.view(np.int64), sets.offsets).to_arrow(pa.int64())], ["set", "shingles"])

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["set"].to_numpy()
        roots = sketched_families(folded(rows["sketch"].tolist()), rows["n_shingles"].to_numpy(), percent)
        apart = roots != np.arange(len(ids))
        return pd.DataFrame({"a": ids[apart], "b": ids[roots[apart]]})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set")
        ids = rows["set"].to_numpy()
        roots = grown_components(rows["shingles"].tolist(), percent)
        apart = roots != np.arange(len(ids))
        return pd.DataFrame({"a": ids[apart], "b": ids[roots[apart]]})

    described = docs.mapInArrow(describe, "doc_id bigint, row bigint, n_shingles bigint, set bigint, sketch binary").checkpoint()
    classes = described.where("set IS NOT NULL").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), F.max("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")).checkpoint()

    signed = docs.mapInArrow(sign, "signature bigint, set bigint").repartition("signature").sortWithinPartitions("signature", "set")
    groups = signed.mapInArrow(hubs, "set bigint, hub bigint").distinct().join(classes.select("set", "n_shingles"), "set").select("hub", "set", "n_shingles").checkpoint()
    weight = F.greatest(F.lit(1), F.col("n_shingles") * 2 / (BIN_SHINGLES * SKETCH_BYTES))
    sketched = _sliced(groups, "hub", weight, GROUP_SKETCHES).join(classes.select("set", "sketch"), "set")
    families = graphs.components(sketched.groupBy("hub", "low", "high").applyInPandas(gather, "a bigint, b bigint"))

    members = families.select(F.col("id").alias("set"), F.col("component").alias("family")).join(classes.select("set", "row", "n_shingles"), "set")
    sets = docs.join(members.select("row", "set"), "row").select("set", "text").mapInArrow(read_sets, "set bigint, shingles array<bigint>")
    members = _sliced(members.select("set", "family", "n_shingles"), "family", F.col("n_shingles"), FAMILY_SHINGLES)
    links = members.select("set", "family", "low", "high").join(sets, "set").groupBy("family", "low", "high").applyInPandas(compare, "a bigint, b bigint")

    linked = graphs.components(links).join(classes.select(F.col("set").alias("id"), "doc_id"), "id")
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    reached = linked.join(smallest, "component").select(F.col("id").alias("set"), "smallest")
    labelled = classes.join(reached, "set", "left").select("set", F.coalesce("smallest", "doc_id").alias("component"))
    return described.join(labelled, "set", "left").select("doc_id", "n_shingles", F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component")).alias("component_id"))
