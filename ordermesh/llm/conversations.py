"""Repair of conversations whose turns are missing, empty, repeated or out of turn.

A repaired conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. :mod:`ordermesh.llm.grammar` finds
the cheapest edits that get there.

Turns are put in order by range, so a conversation of any length is spread over
tasks and cut into parts. Spark counts neighbouring symbols over all parts to
make the grammar's rules. Each part's transfer matrix is then computed on its
own; one small pass per conversation fixes the state at every boundary, after
which the parts' texts are repaired one at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermesh.llm import grammar
from ordermesh.llm.grammar import ASSISTANT, DELETE, GONE, INSERT, KEEP, OTHER, USER, Grammar, Matrix
from ordermesh.sources import sinks

#: Turns of a part, and characters after which it ends early.
PART_TURNS, PART_CHARS = 4096, 1 << 22
#: Rounds of rule making, and the most frequent pairs that each one names.
ROUNDS, PAIRS = 6, 16
SPACES = " \t\n\x0b\f\r"

_ORDER = ("conv_id", "dated", "turn", "role", "text")
_COUNTS = ("blank", "duplicate", "truncated", "illegal")
_EDGES = "n_turns bigint, first_turn bigint, last_turn bigint, first_role string, last_role string"
_TURNS = "array<struct<role:string,text:string>>"
_REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def _marked(turns: DataFrame) -> DataFrame:
    """One row per different turn of a place, with its copies, its symbol and whether it is blank.

    Only the first turn with a role and text gets a symbol that may stay. Copies
    are counted before anything moves, so that no task meets them one by one.
    """
    whole = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = turns.select("conv_id", F.col("turn").isNotNull().alias("dated"), F.coalesce(F.col("turn").cast("bigint"), F.lit(0)).alias("turn"), whole("role"), whole("text"))
    rows = rows.groupBy(*_ORDER).agg(F.count("*").alias("copies"))
    firsts = rows.groupBy("conv_id", "role", "text").agg(F.min(F.struct("dated", "turn")).alias("at")).select("conv_id", "at.*", "role", "text", F.lit(0).cast("bigint").alias("copies"), F.lit(True).alias("first"))
    both = rows.withColumn("first", F.lit(False)).unionByName(firsts).groupBy(*_ORDER).agg(F.sum("copies").alias("copies"), F.max("first").alias("first"))
    end = F.substring(F.rtrim("text", F.lit(SPACES)), -1, 1)
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    symbol = F.when((end == "") | ~F.col("first"), GONE).when(end.isin(".", "!", "?"), role).otherwise(F.upper(role))
    return both.select(*_ORDER, "copies", (end == "").alias("blank"), symbol.alias("symbol"))


class _Part:
    """Neighbouring turns of one conversation, counted as they come."""

    def __init__(self, conv_id) -> None:
        self.conv_id, self.symbols, self.length, self.chars = conv_id, [], 0, 0
        self.turns, self.counts = [], dict.fromkeys(_COUNTS, 0)
        self.n_turns, self.first_turn, self.last_turn = 0, None, None
        self.first_role = self.last_role = None

    def add(self, turn: int | None, role: str, text: str, copies: int, blank: bool, symbol: str) -> None:
        """``copies`` equal turns, of which the first has the given symbol and the others have to go."""
        initial = role[:1]
        self.symbols.append(symbol + GONE * (copies - 1))
        self.length += copies
        if blank:
            self.counts["blank"] += copies
        else:
            self.counts["duplicate"] += copies - (symbol != GONE)
            self.counts["truncated"] += symbol.isupper()
        if symbol != GONE:
            self.turns.append({"role": role, "text": text})
            self.chars += len(text)
        if self.first_role is None:
            self.first_role = initial
        else:
            self.counts["illegal"] += illegal(self.last_role, initial)
        self.counts["illegal"] += copies - 1  # no role may follow itself
        self.last_role = initial
        if turn is not None and turn != self.last_turn:
            self.n_turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn

    def row(self, number: int) -> dict:
        edges = {k: getattr(self, k) for k in ("n_turns", "first_turn", "last_turn", "first_role", "last_role")}
        return {"conv_id": self.conv_id, "part": number, "symbols": "".join(self.symbols), "turns": self.turns} | self.counts | edges


def illegal(role: str, following: str) -> bool:
    """Whether turns with these initials may not follow each other."""
    return role + following not in ("su", "ua", "au")


def _cut(rows: Iterable[tuple], longest: int) -> Iterator[_Part]:
    """Parts of ordered rows of (conv_id, dated, turn, role, text, copies, blank, symbol)."""
    part = None
    for conv_id, dated, turn, role, text, copies, blank, symbol in rows:
        while copies:
            if part is None or part.conv_id != conv_id or part.length >= longest or part.chars > PART_CHARS:
                if part:
                    yield part
                part = _Part(conv_id)
            n = min(copies, longest - part.length)
            part.add(turn if dated else None, role, text, n, blank, symbol)
            copies, symbol = copies - n, GONE
    if part:
        yield part


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterable[dict], schema: pa.Schema, weight) -> Iterator[pa.RecordBatch]:
    """Record batches of a few megabytes, by the characters that ``weight`` finds in a row."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + weight(row)
        if size > PART_CHARS:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _arrow(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def in_parts(turns: DataFrame, longest: int = PART_TURNS) -> DataFrame:
    """The conversations cut into parts of up to ``longest`` neighbouring turns, numbered in order."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, part bigint, symbols string, turns {_TURNS}, " + ", ".join(f"{c} bigint" for c in _COUNTS) + f", {_EDGES}"
    arrow = _arrow(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = TaskContext.get().partitionId() << 32
        yield from _batches((p.row(start + i) for i, p in enumerate(_cut(_rows(batches), longest))), arrow, lambda r: sum(len(t["text"]) for t in r["turns"]))

    return _marked(turns).repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER).mapInArrow(cut, schema)


def make_rules(parts: DataFrame, rounds: int = ROUNDS, pairs: int = PAIRS) -> Grammar:
    """Re-Pair rules for the most frequent neighbours among the ``symbols`` of all parts.

    Each round names the pairs that recur most and replaces them everywhere, so
    a rule covers up to twice as many turns as those before it. Only the counts
    of a round's rules reach the driver.
    """
    sequences = parts.groupBy("symbols").agg(F.count("*").alias("n")).checkpoint()
    rules = []
    for _ in range(rounds):
        neighbours = F.explode(F.regexp_extract_all("symbols", F.lit("(?=(..))"), F.lit(1)))
        top = sequences.select(neighbours.alias("pair"), "n").groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "pair").limit(pairs).collect()
        if not top:
            break
        for r in top:
            rules.append((chr(0xE000 + len(rules)), r["pair"]))
            sequences = sequences.withColumn("symbols", F.replace("symbols", F.lit(rules[-1][1]), F.lit(rules[-1][0])))
    return Grammar(rules)


def _repaired(symbols: str, turns: list[dict], edits: str, state: int) -> Iterator[dict]:
    """The turns that edits leave of a part, entered in the given state."""
    symbol, left = iter(symbols), iter(turns)
    for edit in edits:
        turn = next(left) if edit != INSERT and next(symbol) != GONE else None
        if edit == DELETE:
            continue
        if edit == KEEP and turn["role"][:1] == "s":
            state = grammar.SYSTEM
        else:
            state = ASSISTANT if state == USER else USER
        role = turn["role"] if edit == KEEP else "assistant" if state == ASSISTANT else "user"
        yield {"role": role, "text": turn["text"] if turn else ""}


class _Conversation:
    """What is known of one conversation while its parts pass by, first without and then with their texts."""

    def __init__(self, conv_id) -> None:
        self.conv_id, self.outlines, self.states, self.done = conv_id, [], None, 0
        self.audit, self.digest, self.empty, self.cost, self.ending = [], hashlib.sha256(), True, 0, ""

    def decide(self) -> None:
        matrices = [Matrix(tuple(o["matrix"][:16]), tuple(o["matrix"][16:])) for o in self.outlines]
        self.cost, self.states, self.ending = grammar.path(matrices)

    def repair(self, rules: Grammar, symbols: str, turns: list[dict]) -> list[dict]:
        if self.states is None:
            self.decide()
        before, after = self.states[self.done : self.done + 2]
        edits = rules.edits(rules.compress(symbols), before, after)
        self.done += 1
        if self.done == len(self.outlines):
            edits += self.ending
        self.audit.append(edits)
        out = list(_repaired(symbols, turns, edits, before))
        for t in out:
            self.digest.update(f"{'' if self.empty else chr(10)}{t['role']}:{t['text']}".encode())
            self.empty = False
        return out

    def report(self) -> dict:
        parts = self.outlines
        neighbours = list(zip(parts, parts[1:], strict=False))
        counts = {c: sum(p[c] for p in parts) for c in _COUNTS}
        counts["illegal"] += sum(illegal(a["last_role"], b["first_role"]) for a, b in neighbours)
        dated = [p for p in parts if p["n_turns"]]
        distinct = sum(p["n_turns"] for p in dated) - sum(a["last_turn"] == b["first_turn"] for a, b in zip(dated, dated[1:], strict=False))
        gaps = dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - distinct if dated else 0
        return {"gaps": gaps} | counts | {"cost": self.cost, "audit": "".join(self.audit), "repaired_sha256": self.digest.hexdigest()}


def repair(turns: DataFrame, conversations: DataFrame | None = None, longest_part: int = PART_TURNS) -> DataFrame:
    """Repaired conversations in parts: (conv_id, part, turns, report).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns count in the order of ``turn``, those without one first, then
    by role and text. ``turns`` of the result are the repaired ones of up to
    ``longest_part`` turns and any inserted between them. The last row of each conversation has a ``report``, which
    is NULL elsewhere: missing turn numbers (gaps), blank, repeated and truncated
    turns, neighbours out of turn (illegal), the cost and initials of the edits,
    and a digest of the repaired ``role:text`` lines.

    A NULL role or text counts as one space, a NULL conv_id is a conversation of
    its own, and an exact copy of a turn is a repetition. ``conversations`` may
    name more conv_ids: those without turns get an empty report. Without both
    there are no rows.
    """
    spark = turns.sparkSession
    kind = turns.schema["conv_id"].dataType.simpleString()
    target = sinks.run_folder(spark, "conversations")
    in_parts(turns, longest_part).write.parquet(target)
    parts = spark.read.parquet(target)
    rules = make_rules(parts)

    small = [c for c in parts.columns if c not in ("symbols", "turns")]
    outline = f"{', '.join(f'{n} {t}' for n, t in parts.select(small).dtypes)}, matrix array<bigint>"
    arrow = _arrow(outline)

    def outlined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [rules.matrix(rules.compress(s)) for s in batch.column("symbols").to_pylist()]
            matrix = pa.array([m.costs + m.ranks for m in found], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in small), matrix], schema=arrow)

    outlines = parts.select(*small, "symbols").mapInArrow(outlined, outline)
    rows = outlines.select("conv_id", F.lit(1).alias("step"), "part", F.struct(*outlines.columns[2:]).alias("outline")).unionByName(
        parts.select("conv_id", F.lit(2).alias("step"), "part", "symbols", "turns"), allowMissingColumns=True
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct().withColumn("step", F.lit(0)), allowMissingColumns=True)
    schema = f"conv_id {kind}, part bigint, turns {_TURNS}, report struct<{_REPORT.replace(' ', ':').replace(',:', ',')}>"
    result = _arrow(schema)

    def finished(rows: Iterator[tuple]) -> Iterator[dict]:
        now, held = None, None
        for conv_id, step, _, outline, symbols, turns in rows:
            if now is None or now.conv_id != conv_id:
                if now:
                    yield held | {"report": now.report()}
                now, held = _Conversation(conv_id), {"conv_id": conv_id, "part": 0, "turns": [], "report": None}
            if step == 1:
                now.outlines.append(outline)
            elif step == 2:
                if now.done:
                    yield held
                held = held | {"part": now.done, "turns": now.repair(rules, symbols, turns)}
        if now:
            yield held | {"report": now.report()}

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(finished(_rows(batches)), result, lambda r: sum(len(t["text"]) for t in r["turns"]))

    ordered = rows.select("conv_id", "step", "part", "outline", "symbols", "turns").repartition("conv_id").sortWithinPartitions("conv_id", "step", "part")
    return ordered.mapInArrow(finish, schema)
