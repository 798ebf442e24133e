"""Repair conversations so that an optional system turn is followed by turns of user and assistant in pairs.

Rows may be kept, given another role or deleted, and empty turns may be inserted, each at a price. The
cheapest edits come from a weighted CYK parse. The grammar is in Chomsky normal form: ``[p,q]`` stands
for any rows that lead from state ``p`` of a conversation to ``q``, and ``[p,q] -> [p,r] [r,q]``. The
cell of a span of rows holds the least ``(cost, edits)`` for each ``[p,q]``, insertions on both sides
included. A derivation passes through some state at every row, so neighbouring spans can be combined
two by two, bottom-up by span length, and no other splits have to be tried.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.functions.joins import bounded_broadcast
from citeflow.llm.positions import numbered, same_values
from citeflow.session import materialize

# States: nothing yet, after the system's turn, after the user's, after the assistant's.
STATES = "0sua"
MOVES = {"s": ["0s"], "u": ["0u", "su", "au"], "a": ["ua"]}
ACCEPTED = ("00", "0a")
CELL = [p + q for p in STATES for q in STATES]
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
FAULTS = ("", "blank", "duplicate", "truncated")
SPACE = " \t\n\x0b\x0c\r"
LEGAL = ("su", "ua", "au")
NAMES = {"u": "user", "a": "assistant"}
# Rows that are parsed together, and spans that are combined together.
SPAN_ROWS, FAN = 256, 64
SPAN_SCHEMA = ("conv_id long, span long, first string, last string, illegal long, blank long, duplicate long, truncated long, "
               "turns long, low long, high long, costs array<long>, edits array<string>, cost long, audit string")

Cell = dict[str, tuple[int, str]]


def least(found: Iterator[tuple[str, tuple[int, str]]]) -> Cell:
    cell: Cell = {}
    for way, cost in found:
        if way not in cell or cost < cell[way]:
            cell[way] = cost
    return cell


def joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans. Of equally cheap edits the first by ASCII order is taken."""
    return least((a[0] + b[1], (x[0] + y[0], x[1] + y[1])) for a, x in left.items() for b, y in right.items() if a[1] == b[0])


def insertions() -> Cell:
    """The cheapest way from each state to each other with inserted turns only."""
    once = least(chain(((p + p, (0, "")) for p in STATES), ((way, (INSERT, "I")) for c in NAMES for way in MOVES[c])))
    return joined(joined(once, once), once)


@lru_cache(maxsize=None)
def row_cell(initial: str, fault: str) -> Cell:
    extra = CUT_OFF if fault == "truncated" else 0
    ways = [(p + p, (DELETE, "D")) for p in STATES]
    if fault not in ("blank", "duplicate"):
        ways += [(way, (KEEP + extra, "K")) for way in MOVES.get(initial, [])]
        ways += [(way, (REROLE + extra, "R")) for c in NAMES for way in MOVES[c]]
    return joined(joined(insertions(), least(iter(ways))), insertions())


def combined(cells: list[Cell]) -> Cell:
    """One cell for neighbouring spans, the shorter ones first."""
    while len(cells) > 1:
        cells = [joined(*cells[k : k + 2]) if k + 1 < len(cells) else cells[k] for k in range(0, len(cells), 2)]
    return cells[0]


@lru_cache(maxsize=20_000)
def short_cell(rows: tuple[tuple[str, str], ...]) -> Cell:
    return combined([row_cell(*r) for r in rows])


def cheapest(costs: list[int | None], edits: list[str]) -> tuple[int, str]:
    return min((costs[CELL.index(way)], edits[CELL.index(way)]) for way in ACCEPTED if costs[CELL.index(way)] is not None)


def rows_span(rows: list[dict]) -> dict:
    """The summary of up to ``SPAN_ROWS`` neighbouring rows, each with ``initial``, ``fault`` and ``turn``."""
    kinds = [(r["initial"], r["fault"]) for r in rows]
    cell = combined([short_cell(tuple(kinds[k : k + 8])) for k in range(0, len(kinds), 8)])
    turns = [r["turn"] for r in rows if r["turn"] is not None]
    faults = [f for _, f in kinds]
    return {"first": kinds[0][0], "last": kinds[-1][0], "illegal": sum(a[0] + b[0] not in LEGAL for a, b in zip(kinds, kinds[1:])),
            **{f: faults.count(f) for f in FAULTS[1:]}, "turns": len(set(turns)), "low": min(turns, default=None), "high": max(turns, default=None),
            "costs": [cell.get(way, (None,))[0] for way in CELL], "edits": [cell.get(way, (0, ""))[1] for way in CELL]}


def two_spans(a: dict, b: dict) -> dict:
    """Everything about two neighbouring spans but their cells; turns ascend, so only the border can repeat one."""
    return {"first": a["first"], "last": b["last"], "illegal": a["illegal"] + b["illegal"] + (a["last"] + b["first"] not in LEGAL),
            **{f: a[f] + b[f] for f in FAULTS[1:]},
            "turns": a["turns"] + b["turns"] - (a["high"] is not None and a["high"] == b["low"]),
            "low": b["low"] if a["low"] is None else a["low"], "high": a["high"] if b["high"] is None else b["high"]}


def joined_spans(spans: list[dict]) -> dict:
    cell = combined([{way: (c, e) for way, c, e in zip(CELL, s["costs"], s["edits"]) if c is not None} for s in spans])
    return reduce(two_spans, spans) | {"costs": [cell.get(way, (None,))[0] for way in CELL], "edits": [cell.get(way, (0, ""))[1] for way in CELL]}


def span_table(groups: DataFrame, summary) -> DataFrame:
    """``summary`` of each group's ``members`` in their order, as a span. ``groups`` has ``conv_id`` and ``span``."""
    schema = pa.schema([("conv_id", pa.int64()), ("span", pa.int64()), ("first", pa.string()), ("last", pa.string())]
                       + [(c, pa.int64()) for c in ("illegal", *FAULTS[1:], "turns", "low", "high")] + [("costs", pa.list_(pa.int64())), ("edits", pa.list_(pa.string())), ("cost", pa.int64()), ("audit", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                rows = batch.slice(k, 1000).to_pylist()
                found = [{"conv_id": r["conv_id"], "span": r["span"]} | summary(sorted(r["members"], key=lambda m: m["at"])) for r in rows]
                for span in found:
                    span["cost"], span["audit"] = cheapest(span["costs"], span["edits"])
                yield pa.RecordBatch.from_pylist(found, schema)

    return groups.mapInArrow(run, SPAN_SCHEMA)


def ordered_rows(conversations: DataFrame) -> DataFrame:
    """The rows as ``(conv_id, turn, role, text, at)``, ``at`` ascending within each conversation.

    A null role or text is read as one space. The order is by turn (nulls first), role and text.
    """
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *[F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")])
    turn = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role").asc()]
    # Long texts need not take part in dividing the rows, only in sorting them.
    rows = rows.repartitionByRange(*turn, F.substring("text", 1, 40)).sortWithinPartitions(*turn, F.col("text").asc())
    return materialize(rows.withColumn("at", F.monotonically_increasing_id()), "conversation_rows")


def row_faults(rows: DataFrame) -> DataFrame:
    """``(conv_id, at, turn, initial, fault)`` of :func:`ordered_rows`: each row's first fault, or an empty text."""
    whole = F.rtrim(F.col("text"), F.lit(SPACE))
    rows = rows.select("conv_id", "at", "turn", F.substring("role", 1, 1).alias("initial"), F.sha2(F.concat("role", F.lit("\0"), "text"), 256).alias("said"),
                       (whole == "").alias("blank"), (~F.substring(whole, -1, 1).isin(".", "!", "?")).alias("truncated"))
    said = rows.groupBy(F.col("conv_id").alias("_conv_id"), F.col("said").alias("_said")).agg(F.min("at").alias("since"), F.count(F.lit(1)).alias("n"))
    # Written first, so that Spark can split the rows of a text that is said very often.
    said = materialize(said.where("n > 1").drop("n"), "repeated_turns")
    found = rows.join(bounded_broadcast(said), same_values(rows, said, ["conv_id", "said"]), "left")
    fault = F.when(F.col("blank"), "blank").when(F.col("at") > F.col("since"), "duplicate").when(F.col("truncated"), "truncated").otherwise("")
    return found.select("conv_id", "at", "turn", "initial", fault.alias("fault"))


def parse(rows: DataFrame) -> DataFrame:
    """One span for each conversation of :func:`ordered_rows`, with its counts, ``cost`` and ``audit``."""
    members = F.collect_list(F.struct("at", "turn", "initial", "fault")).alias("members")
    spans = materialize(span_table(row_faults(rows).groupBy("conv_id", F.floor(F.col("at") / SPAN_ROWS).alias("span")).agg(members), rows_span), "conversation_spans")
    counts = spans.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts.where("n > 1").select(F.col("conv_id").alias("_conv_id")), "long_conversations")
    whole = spans.join(bounded_broadcast(counts), same_values(spans, counts, ["conv_id"]), "left_anti")
    most = counts.count()
    rest = spans.join(bounded_broadcast(counts), same_values(spans, counts, ["conv_id"]), "left_semi")
    while most:
        rest = numbered(rest, ["conv_id"], ["span"], "conversation_spans").withColumn("at", F.col("i")).drop("span")
        groups = rest.groupBy("conv_id", F.floor(F.col("i") / FAN).alias("span"), F.ceil(F.col("size") / FAN).alias("left"))
        groups = groups.agg(F.collect_list(F.struct(*[c for c in rest.columns if c not in ("conv_id", "i", "size")])).alias("members"))
        done = materialize(span_table(groups.where("left = 1").drop("left"), joined_spans), "conversation_spans")
        rest = materialize(span_table(groups.where("left > 1").drop("left"), joined_spans), "conversation_spans")
        whole, most = whole.unionByName(done), rest.limit(1).count()

    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0)).alias("gaps")
    return whole.select("conv_id", gaps, "blank", "duplicate", "truncated", "illegal", "cost", "audit")


class _Conversation:
    """Writes a repaired conversation turn by turn as its rows arrive."""

    def __init__(self, audit: str):
        self.audit, self.at, self.state = audit, 0, "0"

    def _new(self) -> str:
        self.state = "a" if self.state == "u" else "u"
        return NAMES[self.state]

    def inserted(self) -> Iterator[tuple[str, str]]:
        while self.audit[self.at : self.at + 1] == "I":
            self.at += 1
            yield self._new(), ""

    def add(self, role: str, text: str) -> Iterator[tuple[str, str]]:
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit == "K":
            self.state = role[0]
            yield role, text
        elif edit == "R":
            yield self._new(), text


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str | None, str]]:
    """``(conv_id, role, text)`` of every repaired turn; a null role begins a conversation.

    Each conversation's audit comes first, as the text of the row without a role.
    """
    conv, now = None, None
    for batch in batches:
        for k in range(0, batch.num_rows, 1000):
            part = batch.slice(k, 1000)
            for key, role, text in zip(*(part.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if role is None:
                    if now:
                        yield from ((conv, *turn) for turn in now.inserted())
                    conv, now = key, _Conversation(text)
                    yield conv, None, ""
                else:
                    yield from ((conv, *turn) for turn in now.add(role, text))
    if now:
        yield from ((conv, *turn) for turn in now.inserted())


def _with_audits(rows: DataFrame, parsed: DataFrame) -> DataFrame:
    """Each conversation's audit and then its rows, read in order by one task that holds a batch at a time."""
    audits = parsed.select("conv_id", F.lit(-1).cast("long").alias("at"), F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    both = audits.unionByName(rows.select("conv_id", "at", "role", "text"))
    return both.repartition("conv_id").sortWithinPartitions("conv_id", "at").select("conv_id", "role", "text")


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)``: the conversations after the cheapest repair."""
    rows = ordered_rows(conversations)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, size = 0, [], 0
        for conv, role, text in _repaired(batches):
            place = place + 1 if role is not None else -1
            if role is not None:
                held.append({"conv_id": conv, "place": place, "role": role, "text": text})
                size += len(text) + 100
            if size > 4 << 20:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return _with_audits(rows, materialize(parse(rows), "parsed_conversations")).mapInArrow(run, "conv_id long, place long, role string, text string")


def repair_report(conversations: DataFrame, asked: Column | None = None) -> DataFrame:
    """One row for each ``conv_id``: what was wrong, what the repair costs, its edits and a hash of the result.

    ``gaps`` counts turn numbers missing between the first and the last. A row's first fault counts: ``blank``,
    ``duplicate`` (same role and text earlier) or ``truncated`` (no full stop, exclamation or question mark at the end).
    ``illegal`` counts neighbouring roles that may not follow each other. ``audit`` has a letter for each edit: Keep,
    Rerole, Delete, Insert. ``repaired_sha256`` is over the lines ``role:text``. Rows for which ``asked`` is false are
    not part of their conversation, but it is reported even if none is left. A null ``conv_id`` is one of its own.
    """
    asked = F.lit(True) if asked is None else asked
    rows = ordered_rows(conversations.where(asked))
    parsed = materialize(parse(rows), "parsed_conversations")
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, hashes, now, mark = [], [], None, ""
        for conv, role, text in _repaired(batches):
            if role is None:
                if now:
                    hashes.append(now.hexdigest())
                ids.append(conv)
                now, mark = hashlib.sha256(), ""
            else:
                now.update(f"{mark}{role}:{text}".encode())
                mark = "\n"
        if now:
            hashes.append(now.hexdigest())
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(hashes, pa.string())], schema)

    hashes = _with_audits(rows, parsed).mapInArrow(run, "conv_id long, repaired_sha256 string").withColumnsRenamed({"conv_id": "_conv_id"})
    found = parsed.join(hashes, same_values(parsed, hashes, ["conv_id"])).drop("_conv_id")
    gone = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.max(asked.cast("int")).alias("left")).where("coalesce(left, 0) = 0")
    zeros = [F.lit(0).cast("long").alias(c) for c in ("gaps", *FAULTS[1:], "illegal", "cost")]
    return found.unionByName(gone.select("conv_id", *zeros, F.lit("").alias("audit"), F.sha2(F.lit(""), 256).alias("repaired_sha256")))
