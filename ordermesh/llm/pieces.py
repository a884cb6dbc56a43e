"""SentencePiece encoding and decoding with a max-plus scan over long texts.

Texts get the ids that the model's own merges give. No piece runs over the start
of a word, so words are encoded one by one and remembered.

A giant document is split into chunks that are read independently. A sequence of
tokens is what the merges give exactly if they leave every two neighbours apart;
such a step scores 0, any other minus infinity. Taking sums for products and
maxima for sums, each chunk is a transfer matrix from the tokens that can lie
across its start to those that can lie across its end. The matrices are small;
one task per text goes through them in order, which leaves one token at every
boundary, and each chunk is then traced back on its own.

Byte pieces spell characters that no piece covers, and a literal U+2581, which
otherwise stands for a space; so decoding gives back every text exactly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from ordermesh.llm import texts
from ordermesh.llm.texts import Ragged
from ordermesh.sources import sinks

MODEL = "piece_bpe_32k.model"
#: Characters of a chunk, and of the longest text that is encoded in one.
CHUNK, WHOLE = 1 << 15, 1 << 16
#: Characters of words, and pairs of neighbours, that a task remembers before it starts afresh. A character
#: takes about 25 bytes, which stay with the worker for whatever runs there next.
REMEMBERED_CHARS, REMEMBERED_PAIRS = 2_000_000, 200_000
#: Bytes of text encoded together.
PART_BYTES = 1 << 20

_WORD = re.compile(r" *+[^ ]++| ++")
_NEVER = -np.inf


def read_model(path: str | None = None) -> bytes:
    """The model file at ``path``, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def _spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[i] .. starts[i] + lengths[i] - 1 of every i, in a row."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


class Encoder:
    """A model's merges, with the words and neighbours seen so far. Runs of ids are bytes of 32-bit integers."""

    def __init__(self, model: bytes) -> None:
        read = model_format.ModelProto.FromString(model)
        rules, kind = read.normalizer_spec, model_format.ModelProto.SentencePiece
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not read.trainer_spec.byte_fallback:
            raise ValueError("the model rewrites texts, so they could not be decoded exactly")
        rules.add_dummy_prefix = False  # words bring their own space
        self.merges = sentencepiece.SentencePieceProcessor(model_proto=read.SerializeToString())
        self.pieces = {p.piece.replace("▁", " ") for p in read.pieces if p.type in (kind.NORMAL, kind.USER_DEFINED)}
        if any(" " in p.lstrip(" ") for p in self.pieces):
            raise ValueError("the model has pieces that run over the start of a word")
        self.longest = max(map(len, self.pieces))
        spelled = [bytes([int(p.piece[1:-1], 16)]) if p.type == kind.BYTE else p.piece.replace("▁", " ").encode() if p.type in (kind.NORMAL, kind.USER_DEFINED) else b"" for p in read.pieces]
        self.spelled = Ragged(np.frombuffer(b"".join(spelled), np.uint8), np.cumsum([0, *map(len, spelled)]))
        self.literal = np.array([self.merges.piece_to_id(f"<0x{b:02X}>") for b in "▁".encode()], np.int32).tobytes()
        self.known: dict[str, bytes] = {}
        self.known_chars = 0
        self.apart: dict[tuple[str, str], bool] = {}

    def ids(self, word: str) -> bytes:
        """Ids of one word or part of a word."""
        if word not in self.known:
            parts = (np.array(self.merges.encode(part), np.int32).tobytes() for part in word.split("▁"))
            self.known[word] = self.literal.join(parts)
            self.known_chars += len(word)
        return self.known[word]

    def words(self, text: str) -> bytes:
        """Ids of a text that begins with a word."""
        if self.known_chars > REMEMBERED_CHARS:
            self.known, self.known_chars = {}, 0
        words = _WORD.findall(text)
        for word in set(words).difference(self.known):
            self.ids(word)
        return b"".join(map(self.known.__getitem__, words))

    def encode(self, values: list[str]) -> Ragged:
        """Ids of each text; an empty text has none."""
        found = [self.words(f" {v}") if v else b"" for v in values]
        return Ragged(np.frombuffer(b"".join(found), np.int32), np.cumsum([0, *(len(f) // 4 for f in found)]))

    def decode(self, ids: Ragged) -> Ragged:
        """The UTF-8 bytes that each run of ids spells, with the leading space of the encoding."""
        lengths = np.diff(self.spelled.offsets)[ids.values]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return Ragged(self.spelled.values[_spread(self.spelled.offsets[ids.values], lengths)], ends[ids.offsets])

    def is_token(self, part: str) -> bool:
        """Whether the merges make one token of it; a character spelled by bytes counts as one."""
        return len(part) == 1 or (part in self.pieces and len(self.ids(part)) == 4)

    def leaves_apart(self, before: str, token: str) -> bool:
        """Whether two neighbouring tokens stay as they are."""
        pair = before, token
        if pair not in self.apart:
            if len(self.apart) > REMEMBERED_PAIRS:
                self.apart = {}
            self.apart[pair] = self.ids(before + token) == self.ids(before) + self.ids(token)
        return self.apart[pair]

    def across(self, text: str, at: int) -> list[tuple[int, int]]:
        """(start, end) of every token that begins before a place and ends there or later."""
        return [(s, e) for s in range(max(0, at - self.longest), at) for e in range(at, min(len(text), s + self.longest) + 1) if self.is_token(text[s:e])]

    def follow(self, text: str, start: int, before: str, stop: int, other: dict[int, str] | None = None) -> dict[int, str]:
        """The last token up to each place, if a token ends there, after the token ``before``.

        ``other`` is the result for another start; once both agree for the length of a piece, they do from there on.
        """
        last, same, since = {start: before}, 0, min(other) + self.longest if other else 0
        for end in range(start + 1, stop + 1):
            for begin in range(max(start, end - self.longest), end):
                if begin in last and self.is_token(token := text[begin:end]) and self.leaves_apart(last[begin], token):
                    last[end] = token
                    break
            same = same + 1 if other and last.get(end) == other.get(end) else 0
            if same >= self.longest and end >= since:
                return last | {k: v for k, v in other.items() if k > end}
        return last

    def traced(self, last: dict[int, str], at: int) -> bytes:
        """Ids of the tokens that :meth:`follow` found up to a place."""
        start, found = min(last), []
        while at > start:
            found.append(self.ids(last[at]))
            at -= len(last[at])
        return b"".join(reversed(found))


@cache
def encoder(model: bytes) -> Encoder:
    """One encoder per process and model."""
    return Encoder(model)


class Chunk:
    """``text[start:stop]``, with the characters around it that tokens across its ends may take."""

    def __init__(self, own: Encoder, text: str, start: int, stop: int) -> None:
        self.own, self.text = own, text
        self.entries, self.exits = own.across(text, start) or [(0, 0)], own.across(text, stop)
        cuts = [m.start() for m in _WORD.finditer(text) if text[m.start()] == " " and start + own.longest <= m.start() <= stop - own.longest]
        # Between the first word's start and the last one's, the words' own ids hold whatever comes before.
        self.first, self.last = (cuts[0], cuts[-1]) if cuts else (stop, None)
        self.heads: list[dict[int, str]] = []
        for begin, end in self.entries:
            self.heads.append(own.follow(text, end, text[begin:end], self.first, self.heads[0] if self.heads else None))
        self.tail = None if self.last is None else own.follow(text, self.last, "", stop)

    def matrix(self) -> np.ndarray:
        """Score from each token across the start to each one across the end: 0, or minus infinity."""
        out = np.full((len(self.entries), len(self.exits)), _NEVER)
        for i, head in enumerate(self.heads):
            last = head if self.tail is None else self.tail if self.first in head else {}
            for j, (begin, end) in enumerate(self.exits):
                if begin in last and self.own.leaves_apart(last[begin], self.text[begin:end]):
                    out[i, j] = 0
        return out

    def trace(self, entry: int, leave: int) -> tuple[bytes, str]:
        """Ids of the tokens after the one across the start, up to and with the one across the end, and their text."""
        begin, end = self.exits[leave]
        head = self.heads[entry]
        if self.tail is None:
            ids = self.own.traced(head, begin)
        else:
            ids = self.own.traced(head, self.first) + self.own.words(self.text[self.first : self.last]) + self.own.traced(self.tail, begin)
        return ids + self.own.ids(self.text[begin:end]), self.text[self.entries[entry][1] : end]


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Which token lies across every boundary on the best path through all chunks."""
    reached, choices = np.zeros(1), []
    for m in matrices:
        paths = reached[:, None] + m
        choices.append(paths.argmax(0))
        reached = paths.max(0)
    states = [int(reached.argmax())]
    for choice in reversed(choices):
        states.append(int(choice[states[-1]]))
    return states[::-1]


def chunks(text: str, longest: int) -> Iterator[tuple[int, str, int, int]]:
    """(number, text with ``longest`` characters more on both sides, start and stop in it) of a text's chunks."""
    text = f" {text}"
    starts = [0, *range(CHUNK, len(text) - longest, CHUNK)]
    for number, (at, to) in enumerate(zip(starts, [*starts[1:], len(text)], strict=True)):
        low = max(0, at - longest)
        yield number, text[low : to + longest], at - low, to - low


def _same(decoded: Ragged, values: list[str]) -> list[bool]:
    return [decoded[i].tobytes() == (b" " + v.encode() if v else b"") for i, v in enumerate(values)]


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, ids, n_tokens, exact) for every row of ``docs``.

    ``exact`` says that decoding the ids gave back the whole text. A NULL or
    empty text has no ids. Texts over ``WHOLE`` characters are encoded in
    chunks, by any number of tasks. Repeated rows give repeated results, a
    NULL doc_id is carried through, an empty table gives none; other columns
    are ignored.
    """
    sinks.work_root(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_model(model))
    longest = encoder(shared.value).longest
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    giant = F.coalesce(F.length("text"), F.lit(0)) > WHOLE

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for part in texts.parts(batches, size=PART_BYTES):
            values = [v or "" for v in part.column("text").to_pylist()]
            ids = own.encode(values)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids.to_arrow(pa.int32()), pa.array(np.diff(ids.offsets)), pa.array(_same(own.decode(ids), values))], ["doc_id", "ids", "n_tokens", "exact"])

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, text in zip(batch["key"], batch["text"], strict=True):
                for number, piece, start, stop in chunks(text, longest):
                    yield pd.DataFrame({"key": [key], "number": number, "piece": piece, "start": start, "stop": stop})

    def transfer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                matrix = Chunk(encoder(shared.value), r.piece, r.start, r.stop).matrix()
                yield pd.DataFrame({"key": [r.key], "number": r.number, "exits": matrix.shape[1], "open": (matrix == 0).tobytes()})

    def states(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("number")
        path = boundary_states([np.where(np.frombuffer(m, bool).reshape(-1, n), 0.0, _NEVER) for m, n in zip(rows["open"], rows["exits"], strict=True)])
        return pd.DataFrame({"key": rows["key"], "number": rows["number"], "entry": path[:-1], "leave": path[1:]})

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = encoder(shared.value)
        for batch in batches:
            for r in batch.itertuples():
                found, text = Chunk(own, r.piece, r.start, r.stop).trace(r.entry, r.leave)
                ids = np.frombuffer(found, np.int32)
                exact = own.decode(Ragged(ids, np.array([0, len(ids)]))).values.tobytes() == text.encode()
                yield pd.DataFrame({"key": [r.key], "number": r.number, "ids": [ids], "exact": exact})

    # The key has to stay the same when a lost task runs again, so it is stored with the chunks.
    long = docs.where(giant).withColumn("key", F.monotonically_increasing_id()).checkpoint()
    pieces = long.select("key", "text").mapInPandas(split, "key bigint, number int, piece string, start int, stop int").repartition("key", "number").checkpoint()
    paths = pieces.mapInPandas(transfer, "key bigint, number int, exits int, open binary").groupBy("key").applyInPandas(states, "key bigint, number int, entry int, leave int")
    traced = pieces.join(paths, ["key", "number"]).mapInPandas(trace, "key bigint, number int, ids array<int>, exact boolean")
    joined = traced.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("number", "ids"))).alias("parts"), F.every("exact").alias("exact"))
    joined = joined.join(long.select("key", "doc_id"), "key").select("doc_id", F.flatten(F.transform("parts", lambda p: p["ids"])).alias("ids"), "exact")
    joined = joined.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), "exact")
    return docs.where(~giant).mapInArrow(whole, f"doc_id {kind}, ids array<int>, n_tokens bigint, exact boolean").unionByName(joined)


def decode(tokens: DataFrame, model: str | None = None) -> DataFrame:
    """(doc_id, text) of every row's ``ids``; NULL ids give a NULL text, no ids an empty one."""
    shared = tokens.sparkSession.sparkContext.broadcast(read_model(model))
    kind = tokens.select("doc_id").schema[0].dataType.simpleString()

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            out = [None if ids is None else own.decode(Ragged(np.array(ids, np.int32), np.array([0, len(ids)]))).values.tobytes()[1:].decode() for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(spell, f"doc_id {kind}, text string")
