"""Which tokens of two tokenizers stand for the same text, over a whole corpus.

A text is encoded twice. Where a token of both ends at the same byte, the text is
cut; tokens between two cuts form a group, and every pair across a group is a
link. How many documents hold a link tells correspondences from accidents.

Texts are encoded once, and their ids stored. The first pass over them counts
documents per pair and task. A minimal perfect hash gives each distinct pair a
place in dense vectors of counts, which are summed as a tree. The second pass
aligns the documents again and looks their links up, so no link is ever
shuffled. Both passes use array operations over the tokens of many documents.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from ordermesh.llm import perfect, texts
from ordermesh.llm.counts import PATTERN
from ordermesh.llm.perfect import PerfectHash
from ordermesh.llm.texts import Ragged
from ordermesh.sources import sinks

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Distinct pairs whose counts every task can hold, at 18 bytes each.
HELD_PAIRS = 1 << 24
#: Bytes of text that are encoded together, and of one tokenizer's ids that are aligned together.
PART_BYTES = 1 << 20
#: Links of a group from which equal ones are counted instead of listed.
LARGE_GROUP = 1 << 12
#: Pairs of documents that a task gathers before it counts them.
GATHERED = 4_000_000
#: Counts of a block of the dense vectors, and sums that the first level of the tree makes of each.
BLOCK, FAN = 1 << 16, 32

_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
#: What may follow an id in the list of groups; nothing follows a document's last one.
_MARKS = (b",", b"|", b";", b"")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else the next free one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """Both tokenizers, with the bytes that each id stands for."""

    def __init__(self, byte_level: bytes, pieces: bytes) -> None:
        own, letters = json.loads(byte_level), byte_letters()
        special = {t["id"] for t in own["added_tokens"]}  # their strings in a text are ordinary text
        spelled = {i: bytes(map(letters.__getitem__, t)) for t, i in own["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks={t: i for i, t in spelled.items()}, special_tokens={})
        self.a_lengths = np.array([len(spelled.get(i, b"")) for i in range(max(spelled) + 1)])

        read, kind = model_format.ModelProto.FromString(pieces), model_format.ModelProto.SentencePiece
        rules = read.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not read.trainer_spec.byte_fallback:
            raise ValueError("the model rewrites texts, so its tokens have no place in them")
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_lengths = np.array([1 if p.type == kind.BYTE else len(p.piece.replace("▁", " ").encode()) for p in read.pieces])

        ids = range(max(len(self.a_lengths), len(self.b_lengths)))
        self.written = np.array([b"%d%s" % (i, mark) for i in ids for mark in _MARKS])
        self.written = self.written.view(np.uint8).reshape(len(self.written), -1)

    def encode(self, values: list[str | None]) -> tuple[Ragged, Ragged]:
        """Both tokenizers' ids of every text; none if the pieces spell something else, as for a literal U+2581."""
        a = [self.a.encode_to_numpy(f" {v}", disallowed_special=()) if v else () for v in values]
        b = [np.array(ids, np.int64) for ids in self.b.encode([v or "" for v in values], num_threads=1)]
        for i, value in enumerate(values):
            if not value or self.b_lengths[b[i]].sum() != len(value.encode()) + 1:
                a[i] = b[i] = ()
        return tuple(Ragged(np.concatenate([np.zeros(0, np.int64), *ids]).astype(np.int64), np.cumsum([0, *map(len, ids)])) for ids in (a, b))


def _stored(ids: Ragged) -> pa.Array:
    """Every text's ids as bytes of 32-bit integers, which compress well."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer((ids.offsets * 4).astype(np.int64)), pa.py_buffer(ids.values.astype(np.int32))]).cast(pa.binary())


def _read(column: pa.Array) -> Ragged:
    data, offsets = texts.text_bytes(column)
    return Ragged(data[offsets[0] : offsets[-1]].view(np.int32).astype(np.int64), (offsets - offsets[0]) // 4)


@cache
def tokenizers(byte_level: bytes, pieces: bytes) -> Tokenizers:
    """Both tokenizers, read once per process."""
    return Tokenizers(byte_level, pieces)


class Part:
    """The groups and links of some documents. Groups are numbered through; none reaches over two documents."""

    def __init__(self, own: Tokenizers, a: Ragged, b: Ragged) -> None:
        self.own, self.a, self.b = own, a, b
        ends_a, ends_b = np.cumsum(own.a_lengths[self.a.values]), np.cumsum(own.b_lengths[self.b.values])
        size = int(ends_a[-1]) + 1 if len(ends_a) else 1
        self.last_a, self.last_b = (self._shared(ends, others, size) for ends, others in ((ends_a, ends_b), (ends_b, ends_a)))
        self.group_a, self.group_b = (np.cumsum(last) - last for last in (self.last_a, self.last_b))
        n_groups = int(self.last_a.sum())
        self.sizes_a, self.sizes_b = (np.bincount(g, minlength=n_groups) for g in (self.group_a, self.group_b))
        self.starts_a, self.starts_b = (np.concatenate([[0], np.cumsum(s)]) for s in (self.sizes_a, self.sizes_b))

    @staticmethod
    def _shared(ends: np.ndarray, others: np.ndarray, size: int) -> np.ndarray:
        """Whether a token of the other tokenizer ends at the same byte."""
        marked = np.zeros(size, bool)
        marked[others] = True
        return marked[ends]

    def per_doc(self, per_token: np.ndarray) -> np.ndarray:
        """Sums over every document of a number of each token of the first tokenizer."""
        return np.diff(np.concatenate([[0], np.cumsum(per_token)])[self.a.offsets])

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, pair, how often) of all links; only those of large groups are counted together."""
        doc = np.repeat(np.arange(len(self.a)), np.diff(self.a.offsets))
        n_pieces = len(self.own.b_lengths)
        large = self.sizes_a * self.sizes_b > LARGE_GROUP
        partners = np.where(large, 0, self.sizes_b)[self.group_a]
        ends = np.cumsum(partners)
        partner = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts_b[self.group_a] - (ends - partners), partners)
        found = [(np.repeat(doc, partners), np.repeat(self.a.values * n_pieces, partners) + self.b.values[partner], np.ones(len(partner), np.int64))]
        for g in np.flatnonzero(large):
            ours, n = np.unique(self.a.values[self.starts_a[g] : self.starts_a[g + 1]], return_counts=True)
            theirs, m = np.unique(self.b.values[self.starts_b[g] : self.starts_b[g + 1]], return_counts=True)
            pairs = (ours[:, None] * n_pieces + theirs).ravel()
            found.append((np.full(len(pairs), doc[self.starts_a[g]]), pairs, np.outer(n, m).ravel()))
        return tuple(np.concatenate(columns) for columns in zip(*found, strict=True))

    def doc_pairs(self) -> np.ndarray:
        """Every pair as often as there are documents that hold it."""
        doc, pair, _ = self.links()
        return np.unique(doc << 32 | pair) & 0xFFFFFFFF

    def groups(self) -> pa.Array:
        """The ids of every document's groups, written ``a1,a2|b1;a3|b2,b3``."""
        rows = np.empty(len(self.a.values) + len(self.b.values), np.int64)
        rows[np.arange(len(self.a.values)) + self.starts_b[self.group_a]] = self.a.values * len(_MARKS) + self.last_a
        marks_b = 2 * self.last_b
        marks_b[self.b.offsets[1:][np.diff(self.b.offsets) > 0] - 1] = 3
        rows[np.arange(len(self.b.values)) + self.starts_a[self.group_b + 1]] = self.b.values * len(_MARKS) + marks_b
        written = self.own.written[rows]
        used = written != 0
        offsets = np.concatenate([[0], np.cumsum(used.sum(1))])[self.a.offsets + self.b.offsets]
        return pa.LargeStringArray.from_buffers(len(self.a), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(written[used])).cast(pa.string())

    def columns(self) -> list[pa.Array]:
        counts = np.diff(self.a.offsets), np.diff(self.b.offsets), self.per_doc(self.last_a), self.per_doc(self.sizes_b[self.group_a])
        return [*map(pa.array, counts), self.groups()]


def encode(docs: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """(doc_id, a, b): both tokenizers' ids of every text, as stored bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = tokenizers(*shared.value)
        for rows in texts.parts(batches, size=PART_BYTES):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *map(_stored, own.encode(rows.column("text").to_pylist()))], ["doc_id", "a", "b"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, a binary, b binary")


def _parts(own: Tokenizers, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Part]]:
    for rows in texts.parts(batches, "a", PART_BYTES):
        yield rows, Part(own, _read(rows.column("a")), _read(rows.column("b")))


def count_documents(encoded: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """(pair, docs): in how many of a task's documents a pair occurs; a pair comes from several tasks."""
    shared = encoded.sparkSession.sparkContext.broadcast(files)

    def counted(gathered: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in np.unique(np.concatenate(gathered), return_counts=True)], ["pair", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for _, part in _parts(tokenizers(*shared.value), batches):
            gathered.append(part.doc_pairs())
            size += len(gathered[-1])
            if size > GATHERED:
                yield counted(gathered)
                gathered, size = [], 0
        if gathered:
            yield counted(gathered)

    return encoded.select("a", "b").mapInArrow(run, "pair bigint, docs bigint")


def sum_vectors(counts: DataFrame, places: PerfectHash) -> np.ndarray:
    """Documents per pair at the pair's place, from vectors that tasks fill and two levels of sums add up."""
    shared = counts.sparkSession.sparkContext.broadcast(places)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            np.add.at(vector, shared.value.places(batch.column("pair").to_numpy()), batch.column("docs").to_numpy())
        lane = TaskContext.get().partitionId() % FAN
        for at in range(0, len(vector), BLOCK):
            if (block := vector[at : at + BLOCK]).any():
                yield pa.RecordBatch.from_pylist([{"block": at // BLOCK, "lane": lane, "docs": block.tobytes()}])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(v.as_py(), np.int64) for batch in batches for v in batch.column("docs"))
        yield pa.RecordBatch.from_pylist([{"block": key[0].as_py(), "docs": total.tobytes()}])

    schema = "block bigint, docs binary"
    lanes = counts.mapInArrow(fill, "block bigint, lane bigint, docs binary").groupBy("block", "lane").applyInArrow(add, schema)
    vector = np.zeros(len(places), np.int64)
    for r in lanes.groupBy("block").applyInArrow(add, schema).toLocalIterator():
        block = np.frombuffer(r["docs"], np.int64)
        vector[r["block"] * BLOCK : r["block"] * BLOCK + len(block)] = block
    return vector


def read_tokenizers(folder: str | None = None) -> tuple[bytes, bytes]:
    """The files of both tokenizers in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return tuple(open(os.path.join(folder, name), "rb").read() for name in (BYTE_LEVEL, PIECES))


def align(docs: DataFrame, folder: str | None = None, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, n_best, count_sum) for every row of ``docs``.

    ``groups`` lists both tokenizers' ids, ``a1,a2|b1;a3|b2,b3``. A link's count
    is the number of documents that hold it; ``count_sum`` adds it up over the
    links, and ``n_best`` counts links than which their first token has no more
    frequent one. A NULL or empty text, or one that either tokenizer does not
    spell exactly, has no tokens. Repeated rows count as documents of their own
    and a NULL doc_id is carried through; an empty table gives none, other
    columns are ignored. A text of over some 300 million characters has more
    groups than a value can hold, and fails.

    Beyond ``held_pairs`` distinct pairs, links are joined with their counts instead.
    """
    spark = docs.sparkSession
    files = read_tokenizers(folder)
    target = sinks.run_folder(spark, "token_alignment")
    encode(docs, files).write.option("compression", "zstd").parquet(target)
    encoded = spark.read.parquet(target)
    counts = count_documents(encoded, files).checkpoint()
    distinct = counts.select("pair").distinct().checkpoint()
    n_pairs = distinct.count()
    if n_pairs > held_pairs:
        return _joined(encoded, counts, files)

    places = perfect.build(distinct, n_pairs)
    vector = sum_vectors(counts, places)
    first = places.keys // len(tokenizers(*files).b_lengths)
    best = np.zeros(len(tokenizers(*files).a_lengths), np.int64)
    np.maximum.at(best, first, vector)
    shared = spark.sparkContext.broadcast((files, places, vector, vector == best[first]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, places, vector, is_best = shared.value
        for rows, part in _parts(tokenizers(*files), batches):
            doc, pair, times = part.links()
            at = places.places(pair)
            if (at < 0).any():
                raise ValueError("the stored ids changed between the two passes")
            sums = [np.zeros(len(rows), np.int64) for _ in range(2)]
            for total, values in zip(sums, (is_best, vector), strict=True):
                np.add.at(total, doc, values[at] * times)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *part.columns(), *map(pa.array, sums)], ["doc_id", *_COUNTS, "groups", "n_best", "count_sum"])

    return encoded.mapInArrow(run, f"{_columns(encoded)}, n_best bigint, count_sum bigint")


def _columns(encoded: DataFrame) -> str:
    return f"doc_id {encoded.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{c} bigint' for c in _COUNTS)}, groups string"


def _joined(encoded: DataFrame, counts: DataFrame, files: tuple[bytes, bytes]) -> DataFrame:
    """The result of :func:`align` by joining every document's links with their counts."""
    shared = encoded.sparkSession.sparkContext.broadcast(files)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in _parts(tokenizers(*shared.value), batches):
            doc, pair, times = part.links()
            order = np.argsort(doc, kind="stable")
            offsets = np.searchsorted(doc[order], np.arange(len(rows) + 1))
            found = [Ragged(values[order], offsets).to_arrow(pa.int64()) for values in (pair, times)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *part.columns(), *found], ["doc_id", *_COUNTS, "groups", "pairs", "times"])

    # The row's number has to stay the same when a lost task runs again, so it is stored with the links.
    aligned = encoded.mapInArrow(run, f"{_columns(encoded)}, pairs array<bigint>, times array<bigint>").withColumn("row", F.monotonically_increasing_id()).checkpoint()
    totals = counts.groupBy("pair").agg(F.sum("docs").alias("docs")).withColumn("first", F.expr(f"pair div {len(tokenizers(*files).b_lengths)}"))
    best = totals.groupBy("first").agg(F.max("docs").alias("most"))
    totals = totals.join(best, "first").select("pair", "docs", (F.col("docs") == F.col("most")).cast("bigint").alias("best"))
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).groupBy("row", F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("times"))
    sums = links.join(totals, "pair").groupBy("row").agg(F.sum(F.expr("times * best")).alias("n_best"), F.sum(F.expr("times * docs")).alias("count_sum"))
    return aligned.join(sums, "row", "left").select("doc_id", *_COUNTS, "groups", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")))
