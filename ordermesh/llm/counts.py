"""Token counts that follow edits without counting a whole text again.

A text is cut before single spaces between words, where a byte-level BPE never
joins tokens. Runs of such units are the leaves of a segment tree that holds
the characters and tokens below every node. An edit encodes only the leaves it
touches, with the character next to them, and updates the sums above.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from ordermesh.llm import texts

#: How the vocabulary's texts were split into pre-tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
LEAF_UNITS = 16
#: Distinct units whose counts a task remembers.
REMEMBERED = 600_000

_CUT = re.compile(r"(?<=\S) (?=\S)")
_encoders: dict[str, Counter] = {}


class Counter:
    """Counts the tokens of units, remembering those it has seen."""

    def __init__(self, vocabulary: bytes) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in vocabulary.splitlines() if line)}
        self.encoding = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, int] = {}

    def units(self, values: list[str]) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        counts = list(map(known.get, values))
        if None in counts:
            for i, n in enumerate(counts):
                if n is None:
                    n = known.get(values[i])
                    if n is None:
                        n = len(self.encoding.encode_ordinary(values[i]))
                        if len(values[i]) < 64:
                            known[values[i]] = n
                    counts[i] = n
        return counts


def counter(vocabulary: bytes) -> Counter:
    """One counter per process and vocabulary."""
    key = hashlib.sha256(vocabulary).hexdigest()
    if key not in _encoders:
        _encoders[key] = Counter(vocabulary)
    return _encoders[key]


def read_vocabulary(path: str | None = None) -> bytes:
    """The rank file at ``path``, by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return f.read()


def leaves(text: str, count: Counter) -> tuple[list[int], list[int]]:
    """(characters, tokens) of each run of units in the text."""
    units = _CUT.split(text)
    tokens = count.units([units[0], *(f" {u}" for u in units[1:])]) if text else []
    lengths = [len(units[0]), *(len(u) + 1 for u in units[1:])] if text else []
    starts = range(0, len(lengths), LEAF_UNITS)
    return [sum(lengths[i : i + LEAF_UNITS]) for i in starts], [sum(tokens[i : i + LEAF_UNITS]) for i in starts]


@dataclass
class TokenTree:
    """Sums of characters and tokens in heap order: node i has the children 2i and 2i + 1, node 1 is the whole text."""

    chars: np.ndarray
    tokens: np.ndarray

    @classmethod
    def over(cls, chars: list[int], tokens: list[int]) -> TokenTree:
        width = 1 << max(0, len(chars) - 1).bit_length()
        sums = np.zeros((2, 2 * width), np.int64)
        sums[0, width : width + len(chars)] = chars
        sums[1, width : width + len(tokens)] = tokens
        while width > 1:
            sums[:, width // 2 : width] = sums[:, width : 2 * width : 2] + sums[:, width + 1 : 2 * width : 2]
            width //= 2
        return cls(sums[0], sums[1])

    @property
    def total(self) -> int:
        return int(self.tokens[1])

    def leaf_at(self, at: int) -> tuple[int, int]:
        """(leaf, its first character) of the leaf that holds a character of the text."""
        node, start = 1, 0
        at = min(max(at, 0), int(self.chars[1]) - 1)
        while node < len(self.chars) // 2:
            node *= 2
            if at - start >= self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def edited(self, text: str, start: int, end: int, new: str, count: Counter) -> tuple[TokenTree, str, int]:
        """The tree and the text after replacing ``text[start:end]`` by ``new``, and how many characters were encoded.

        Two characters before the edit and one after it keep a cut intact, so the leaves that hold them are encoded as well.
        """
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        first, low = self.leaf_at(start - 2)
        last, at = self.leaf_at(end)
        high = at + int(self.chars[last])
        after = text[:start] + new + text[end:]
        region = after[low : high + len(after) - len(text)]
        chars, tokens = leaves(region, count)
        width = len(self.chars) // 2
        if len(chars) > last - first + 1:  # more text than these leaves should hold: lay the leaves out anew, none is encoded again
            old = [a[width:].tolist() for a in (self.chars, self.tokens)]
            return TokenTree.over(*(o[: first - width] + n + o[last - width + 1 :] for o, n in zip(old, (chars, tokens), strict=True))), after, len(region)
        self.chars[first : last + 1] = chars + [0] * (last - first + 1 - len(chars))
        self.tokens[first : last + 1] = tokens + [0] * (last - first + 1 - len(tokens))
        while first > 1:
            first, last = first // 2, last // 2
            for sums in (self.chars, self.tokens):
                sums[first : last + 1] = sums[2 * first : 2 * last + 2 : 2] + sums[2 * first + 1 : 2 * last + 2 : 2]
        return self, after, len(region)


def count_through_edits(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """(doc_id, tokens_before, tokens_after, n_edits, chars_before, chars_encoded_again) for every row.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of (start, end,
    text): replace the code points from start up to end, applied one after the
    other, positions beyond the text meaning its end. A NULL text is empty; an
    edit that is NULL or has a NULL position does nothing, a NULL replacement
    deletes. Repeated rows give repeated results, an empty table none; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    names = ["tokens_before", "tokens_after", "n_edits", "chars_before", "chars_encoded_again"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(shared.value)
        for part in texts.parts(batches):
            rows = []
            for text, edits in zip(part.column("text").to_pylist(), part.column("edits").to_pylist(), strict=True):
                text = text or ""
                tree = TokenTree.over(*leaves(text, count))
                before, length, again = tree.total, len(text), 0
                edits = [e for e in edits or [] if e and e["start"] is not None and e["end"] is not None]
                for e in edits:
                    tree, text, encoded = tree.edited(text, e["start"], e["end"], e["text"] or "", count)
                    again += encoded
                rows.append((before, tree.total, len(edits), length, again))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns)], ["doc_id", *names])

    return docs.select("doc_id", "text", "edits").mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"{n} bigint" for n in names))
