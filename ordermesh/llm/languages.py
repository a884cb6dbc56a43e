"""Language identification with bit-sliced Bloom filters over character n-grams.

One Bloom filter per language is laid out in slices: each row of the table
holds one bit per language, so the bitwise AND of the few rows an n-gram
hashes to gives every language that contains it. A text's hits are counted per
language and corrected for the filter's false positives; the language with
most corrected hits is the prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.llm import texts

UNDETERMINED = "und"
GRAM = 4
PROBES = 2
#: A text has no known language below this part of the known share that 99 in 100 held-out texts reach.
FAMILIAR = 1 / 3
#: Known n-grams that every text is granted, since a name or two say little about a language.
GRANTED = 2
#: Characters of one text counted together; the grams across a cut are not counted.
PIECE_CHARS = 1 << 20
#: Bytes of text whose languages are predicted together; looking up their n-grams takes many times that.
PART_BYTES = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class GramFilters:
    """Each of ``tables`` has one bit per language in each row, for up to 64 languages; ``false_rate`` is each filter's chance of a false hit.

    ``least_known`` is the share of n-grams that a text in one of the languages has in common with it at least.
    """

    languages: list[str]
    tables: list[np.ndarray]
    false_rate: np.ndarray
    least_known: float = 0.0

    def containing(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        """For each table and gram hash, a bitmask of the table's languages that contain it."""
        for table in self.tables:
            shift, h = np.uint64(64 - int(np.log2(len(table)))), grams
            masks = table[h >> shift]
            for _ in range(1, PROBES):
                h = h * _ODD
                masks = masks & table[h >> shift]
            yield masks


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def grams(values: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(gram hashes, index of each gram's text, whether each text has a letter).

    Grams run over lower-cased letters, with everything between words read as one space.
    """
    hashes, owners = [], []
    lettered = np.zeros(len(values), bool)
    group: list[tuple[int, str]] = []
    size = 0

    def count() -> None:
        codes = np.frombuffer("".join(x for _, x in group).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat([i for i, _ in group], [len(x) for _, x in group])
        letter = _letters()[codes]
        lettered[owner[letter]] = True
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        codes, owner = np.where(letter, codes, 32)[keep].astype(np.uint64), owner[keep]
        if len(codes) < GRAM:
            return
        h = np.zeros(len(codes) - GRAM + 1, np.uint64)
        for k in range(GRAM):
            h = h * np.uint64(0x100000001B3) + codes[k : len(codes) - GRAM + 1 + k]
        same = owner[: len(h)] == owner[GRAM - 1 :]
        hashes.append(texts.mixed(h[same]))
        owners.append(owner[: len(h)][same])

    for i, value in enumerate(values):
        value = f" {(value or '').lower()} "
        for at in range(0, len(value), PIECE_CHARS):
            group.append((i, value[at : at + PIECE_CHARS]))
            size += len(group[-1][1])
            if size >= PIECE_CHARS:
                count()
                group, size = [], 0
    if group:
        count()
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *hashes]), np.concatenate([none.astype(np.int64), *owners]), lettered


def fit(labelled: DataFrame, sample_rows: int = 400, text: str = "text", lang: str = "lang") -> GramFilters:
    """Filters learnt from about ``sample_rows`` rows of each language in ``labelled``.

    Rows with a NULL text or language teach nothing. The sample is chosen by a
    hash of the text, so it is the same on every run. A gram belongs to a
    language when it occurs there more than once and at least a quarter as
    often as in the language that uses it most. How well a text must be known is
    measured on every fifth row of the sample, by filters learnt from the others.
    Without labelled rows there are no filters, and every text is undetermined.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return GramFilters([], [], np.zeros(0))
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for l in languages for x in (l, min(1.0, sample_rows / sizes[l]))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    rows = chosen.toPandas()
    filters = _learn(rows, languages)
    held_out = np.arange(len(rows)) % 5 == 0
    real, total, _ = _hits(rows.text[held_out].tolist(), _learn(rows[~held_out], languages))
    if total.any():
        filters.least_known = FAMILIAR * float(np.quantile((real.max(0) / np.maximum(total, 1))[total > 0], 0.01))
    return filters


def _learn(rows: pd.DataFrame, languages: list[str]) -> GramFilters:
    """Filters of all n-grams in ``rows``, which has the columns text and lang."""
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for language in languages:
        values, counts = np.unique(grams(rows.text[rows.lang == language].tolist())[0], return_counts=True)
        found.append((values, counts))
    every = np.unique(np.concatenate([v for v, _ in found]))
    rates = np.zeros((len(languages), len(every)))
    for i, (values, counts) in enumerate(found):
        rates[i, np.searchsorted(every, values)] = np.where(counts > 1, counts, 0) / max(1, counts.sum())
    member = (rates > 0) & (rates >= 0.25 * rates.max(0, initial=0))
    slots = 1 << max(10, int(np.ceil(np.log2(8 * max(1, member.sum(1).max(initial=1))))))
    shift = np.uint64(64 - int(np.log2(slots)))
    tables, filled = [], []
    for first in range(0, len(languages), 64):
        some = member[first : first + 64]
        width = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(t).bits >= len(some))
        table = np.zeros(slots, width)
        for i, own in enumerate(some):
            h = every[own]
            for _ in range(PROBES):
                np.bitwise_or.at(table, h >> shift, width(1 << i))
                h = h * _ODD
        tables.append(table)
        filled += [((table >> width(i)) & width(1)).mean() for i in range(len(some))]
    return GramFilters(languages, tables, np.array(filled) ** PROBES)


def _hits(values: list[str | None], filters: GramFilters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(corrected hits by language and text, each text's n-grams, whether it has a letter)."""
    hashes, owner, lettered = grams(values)
    total = np.bincount(owner, minlength=len(values))
    hits = []
    for masks in filters.containing(hashes):
        bit = masks.dtype.type
        hits += [np.bincount(owner[(masks >> bit(i)) & bit(1) == 1], minlength=len(values)) for i in range(min(64, len(filters.languages) - len(hits)))]
    hits = np.array(hits).reshape(len(filters.languages), len(values))
    rate = filters.false_rate[:, None]
    return np.maximum(0, (hits - rate * total) / np.maximum(1e-9, 1 - rate)), total, lettered


def guess(values: list[str | None], filters: GramFilters) -> tuple[list[str], np.ndarray, np.ndarray]:
    """(language, score, whether the text is in a language that the filters know) of each text."""
    real, total, lettered = _hits(values, filters)
    if not filters.languages:
        return [UNDETERMINED] * len(values), np.zeros(len(values)), lettered
    score = np.where(lettered, real.max(0) / np.maximum(real.sum(0), 1e-9), 0.0)
    names = np.where(lettered, np.array(filters.languages, object)[real.argmax(0)], UNDETERMINED)
    return names.tolist(), np.clip(score, 0, 1), lettered & (real.max(0) + GRANTED >= filters.least_known * total)


def predict(docs: DataFrame, filters: GramFilters, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, lang_pred, score) for every row of ``docs``, read from its whole text and nothing else.

    ``score`` is the winner's share of all corrected hits, 0 to 1. A text that
    is NULL or has no letter is ``und`` with score 0. Ties, and texts whose
    letters form no known gram, go to the language first in alphabetical order. Repeated rows give repeated results,
    an empty table none; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    fields = docs.select(key).schema
    schema = f"{key} {fields[0].dataType.simpleString()}, lang_pred string, score double"

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.parts(batches, "text", PART_BYTES):
            names, score, _ = guess(part.column("text").to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(names, pa.string()), pa.array(score)], [key, "lang_pred", "score"])

    return docs.select(F.col(key), F.col(text).alias("text")).mapInArrow(label, schema)


def keep_identified(docs: DataFrame, filters: GramFilters) -> DataFrame:
    """The rows of ``docs`` whose ``text`` is in a language of the filters; a NULL ``lang`` becomes the prediction, all else stays.

    Rows with a NULL text or one without letters go, and those whose n-grams
    hardly occur in any of the languages. Filters without any language know no
    foreign text, so they keep every text with a letter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.parts(batches, "text", PART_BYTES):
            names, _, known = guess(part.column("text").to_pylist(), shared.value)
            at = part.schema.get_field_index("lang")
            lang = pc.coalesce(part.column(at), pa.array(names, part.column(at).type))
            yield part.set_column(at, part.schema.field(at), lang).filter(pa.array(known))

    return docs.mapInArrow(keep, docs.schema)
