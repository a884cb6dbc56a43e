"""Personal data in texts: e-mail addresses, IP addresses, card numbers, phone numbers.

Fixed patterns give the base spans. A character-level tagger (see
:mod:`ordermesh.llm.tagger`), trained on labelled examples, adds spans in
formats that the patterns do not cover, such as national phone numbers or card
numbers grouped by dots.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermesh.llm import texts
from ordermesh.llm.tagger import Tagger, codes

KINDS = ("email", "ip", "card", "phone")
#: Characters the tagger reads at once, and how far one window lies from the next.
WINDOW, STRIDE = 48, 24
#: Characters read on both sides of a digit or an @; none of the kinds exists without one of these.
CONTEXT = 16
#: Windows decoded together.
WINDOW_BATCH = 2048

Span = tuple[str, int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LETTER = re.compile(r"[^\W\d_]")
_ANCHOR = re.compile(r"[0-9@]")
_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the digits pass the checksum of card numbers."""
    doubled = [int(c) for c in reversed(digits)]
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(doubled)) % 10 == 0


def valid(kind: str, found: str) -> bool:
    """The rule that a match of a kind has to pass."""
    if kind == "ip":
        parts = found.split(".")
        return len(parts) == 4 and all(len(p.lstrip("0")) <= 3 and p.isdigit() and int(p) <= 255 for p in parts)
    if kind == "card":
        return 13 <= len(_digits(found)) <= 19 and luhn(_digits(found))
    if kind == "phone":
        return 9 <= len(_digits(found)) <= 15
    return bool(re.search(r"[^\s@]@[^\s@]+\.[^\s@]", found))


def base_spans(text: str) -> list[Span]:
    """Leftmost non-overlapping matches of each kind's pattern that pass its rule, by kind and start."""
    out: list[Span] = []
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            free = domain.end()
            out.append(("email", start, free))
        at = text.find("@", at + 1)
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        out += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if valid(kind, m.group())]
    return out


def labelled_examples(count: int, seed: int = 0) -> list[tuple[str, list[Span]]]:
    """Made-up sentences with the spans of the personal data in them, many formats of each kind.

    About a third hold other things with digits: dates, times, versions,
    prices, order numbers, hexadecimal ids.
    """
    rng = np.random.default_rng(seed)
    pick = lambda *options: options[rng.integers(len(options))]
    word = lambda: "".join(rng.choice(list("etaoinshrdlucmfwypvbgk"), rng.integers(2, 9)))
    digits = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    number = lambda low, high: str(rng.integers(low, high))

    def card() -> str:
        body = pick("4", "5", "37") + digits(13)
        body += next(str(c) for c in range(10) if luhn(body + str(c)))
        return pick("", " ", "-", ".").join(re.findall(".{1,4}", body))

    def phone() -> str:
        area, mid, last = number(200, 999), number(200, 999), digits(4)
        country = pick("", "", "+1 ", "+44 ", "+49-")
        return country + pick(f"({area}) {mid}-{last}", f"{area}-{mid}-{last}", f"{area}.{mid}.{last}", f"({area}) {mid} {last}")

    def other() -> str:
        day = f"{number(1950, 2040)}-{number(10, 13)}-{number(10, 29)}"
        return pick(
            day, day + f" {number(10, 24)}:{number(10, 60)}:{number(10, 60)}", f"{number(1, 12)}/{number(1, 29)}/{number(1990, 2030)}", f"v{number(0, 9)}.{number(0, 20)}.{number(0, 20)}",
            f"{number(1, 9)}.0.", f"{number(1, 999)},{digits(3)}.{digits(2)}", digits(int(rng.integers(1, 13))), f"{word().upper()}-{digits(8)}", "".join(rng.choice(list("0123456789abcdef"), 24)),
            "AKIA" + "".join(rng.choice(list("ABCDEFGHKMNPQRSTUVWX23456789"), 16)), f"@{word()}", f"{number(100, 999)}-{digits(4)}", f"978-{digits(1)}-{digits(4)}-{digits(4)}-{digits(1)}",
            f"{digits(3)} {digits(3)} {digits(3)}", f"{number(1, 90)}-{number(1, 90)}",
        )

    out = []
    for _ in range(count):
        before, after = (" ".join(word() for _ in range(rng.integers(0, 5))) for _ in range(2))
        kind = pick(*KINDS, "other", "other")
        value = {
            "email": lambda: word() + pick("", ".", "_", "+") + pick("", digits(2), word()) + "@" + word() + pick("", digits(1)) + "." + pick("com", "org", "co.uk", "example.com"),
            "ip": lambda: ".".join(number(0, 256) for _ in range(4)), "card": card, "phone": phone, "other": other,
        }[kind]()
        text = f"{before} {value}"
        out.append((f"{text}{pick(' ', ' ', '. ', ', ')}{after}", [] if kind == "other" else [(kind, len(text) - len(value), len(text))]))
    return out


def windows_of(examples: list[tuple[str, list[Span]]]) -> tuple[np.ndarray, np.ndarray]:
    """Training windows and their tags: 0 outside, then a first and an inner tag for each kind."""
    inputs, tags = np.zeros((len(examples), WINDOW), np.int64), np.zeros((len(examples), WINDOW), np.int64)
    for i, (text, spans) in enumerate(examples):
        shift = max(0, min(len(text) - WINDOW, (spans[0][1] - 12) if spans else 0))
        own = codes(text)[shift : shift + WINDOW]
        inputs[i, : len(own)] = own
        for kind, start, end in spans:
            k = 1 + 2 * KINDS.index(kind)
            tags[i, max(0, start - shift) : end - shift] = k + 1
            if start >= shift:
                tags[i, start - shift] = k
    return inputs, tags


@cache
def trained_tagger(examples: int = 4000, steps: int = 300, seed: int = 0) -> Tagger:
    """The tagger fitted on :func:`labelled_examples`; the same for the same arguments."""
    tagger = Tagger(1 + 2 * len(KINDS), seed=seed)
    tagger.fit(*windows_of(labelled_examples(examples, seed)), steps=steps)
    return tagger


def tagged_spans(values: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text.

    Overlapping windows cover every stretch of text near a digit or an @. Each
    is decoded on its own; then every character takes the tag from the window
    in which it lies farthest from an edge, and spans are read from the text's
    one resulting tag sequence, so a span may cross windows.
    """
    plans: list[tuple[int, int]] = []
    coded = [codes(v) for v in values]
    for i, value in enumerate(values):
        reach = -1
        at = -1
        for m in _ANCHOR.finditer(value):
            if min(m.start() + CONTEXT, len(value)) <= reach:
                continue
            at = max(0, m.start() - CONTEXT) if reach < 0 or m.start() - CONTEXT > reach else at + STRIDE
            while True:
                plans.append((i, at))
                reach = at + WINDOW
                if min(m.start() + CONTEXT, len(value)) <= reach:
                    break
                at += STRIDE
    tags = [np.zeros(len(c), np.int8) for c in coded]
    depth = [np.zeros(len(c), np.int8) for c in coded]
    place = np.minimum(np.arange(WINDOW), np.arange(WINDOW)[::-1]).astype(np.int8) + 1
    for k in range(0, len(plans), WINDOW_BATCH):
        own = plans[k : k + WINDOW_BATCH]
        inputs = np.zeros((len(own), WINDOW), np.int64)
        for row, (i, at) in enumerate(own):
            piece = coded[i][at : at + WINDOW]
            inputs[row, : len(piece)] = piece
        for (i, at), found in zip(own, tagger.decode(inputs), strict=True):
            n = min(WINDOW, len(tags[i]) - at)
            deeper = place[:n] > depth[i][at : at + n]
            tags[i][at : at + n][deeper] = found[:n][deeper]
            depth[i][at : at + n][deeper] = place[:n][deeper]
    out = []
    for sequence in tags:
        spans: list[Span] = []
        changes = np.flatnonzero(np.diff((sequence + 1) // 2, prepend=0, append=0) | np.append(sequence % 2 == 1, False))
        for start, end in zip(changes, changes[1:], strict=False):
            if sequence[start]:
                spans.append((KINDS[(sequence[start] - 1) // 2], int(start), int(end)))
        out.append(spans)
    return out


def all_spans(values: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """(base spans, base and added spans) of each text, both by kind and start.

    A span of the tagger is added when it passes its kind's rule and touches no base span.
    """
    out = []
    for value, tagged in zip(values, tagged_spans(values, tagger), strict=True):
        base = base_spans(value)
        added = []
        for kind, start, end in tagged:
            found = value[start:end]
            start, end = start + len(found) - len(found.lstrip()), end - len(found) + len(found.rstrip(" .,;:"))
            if start < end and (kind == "email" or not _LETTER.search(value, start, end)) and valid(kind, value[start:end]) and all(end <= s or e <= start for _, s, e in base):
                added.append((kind, start, end))
        out.append((base, sorted(base + added, key=lambda s: (KINDS.index(s[0]), s[1]))))
    return out


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """One row per document: (doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, n_added).

    The counts and the digest cover the base spans, ``spans`` all of them, each
    as ``kind:start:end`` in code points with the end excluded. A NULL or empty
    text has no spans. Repeated rows give repeated results, an empty table
    none, a NULL doc_id is carried through; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger or trained_tagger())
    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"n_{k} bigint" for k in KINDS) + ", base_sha256 string, spans string, n_added bigint"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in texts.parts(batches):
            values = part.column("text").to_pylist()
            held = [i for i, v in enumerate(values) if v and _ANCHOR.search(v)]
            found: list[tuple[list[Span], list[Span]]] = [([], [])] * len(values)
            for i, spans in zip(held, all_spans([values[i] for i in held], shared.value), strict=True):
                found[i] = spans
            counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in KINDS]
            digest = [hashlib.sha256(_joined(base).encode()).hexdigest() for base, _ in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *counts, pa.array(digest, pa.string()), pa.array([_joined(every) for _, every in found], pa.string()), pa.array([len(e) - len(b) for b, e in found], pa.int64())],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"],
            )

    return docs.select("doc_id", F.col("text")).mapInArrow(scan, schema)
