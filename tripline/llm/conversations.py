"""Mending conversations so that their turns alternate, with as few edits as possible.

A mended conversation has an optional system turn and then pairs of a user and
an assistant turn, or nothing.  The cheapest edits are a shortest path through
the turns (Viterbi), found from the end: a cost vector says what the rest costs
from each state.  A conversation is cut into chunks that are worked through at
the same time, each from a guessed vector at its end.  Cost vectors soon stop
depending on where they started, up to a constant, and constants don't change
which edits are best.  So a chunk is run again only while the vector that its
successor really starts with differs by more than a constant, and no further
back than the two stay apart.  The edits are then read off from the front in
the same way: a chunk is traced again only if it was entered in another state.

Turns are ordered by range, so a conversation of any length is shared among
tasks.  What travels is one byte per turn; texts move once, at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripline.llm.texts import text_slices
from tripline.operators.storage import stored

#: What a turn costs: another role, a deletion, an inserted turn, a truncated turn that stays.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state a turn leads to, by the state before it and the initial of its role.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: The only user or assistant turn that may follow each state, as (role, state after it).
EXPECTED = [("user", USER), ("user", USER), ("assistant", ASSISTANT), ("user", USER)]
#: What it costs to end in each state: turns are inserted until a pair is complete.
AT_END = (0, 2 * INSERT, INSERT, 0)

#: Faults of a turn, the first that applies, and the byte that stands for a turn: fault times 4 plus its initial.
FAULTS = ("", "blank", "duplicate", "truncated")
INITIALS = ("", "s", "u", "a")
DUPLICATE = FAULTS.index("duplicate") * 4

Costs = tuple[int, int, int, int]


def options(turn: int, after: Costs, state: int) -> list[tuple[int, str, int]]:
    """(cost of this and all later turns, edit, next state) for everything that may be done with a turn."""
    fault, initial = FAULTS[turn >> 2], INITIALS[turn & 3]
    found = [(DELETE + after[state], "D", state)]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED * (fault == "truncated")
        if (kept := NEXT.get((state, initial))) is not None:
            found.append((extra + after[kept], "K", kept))
        expected = EXPECTED[state][1]
        found.append((extra + REROLE + after[expected], "R", expected))
    return found


@lru_cache(1 << 16)
def costs_at(turn: int, after: Costs) -> Costs:
    """Costs from each state before a turn, given those after it."""
    costs = [min(options(turn, after, state))[0] for state in range(4)]
    for _ in range(3):  # more than three inserted turns only lead in circles
        costs = [min(own, INSERT + costs[EXPECTED[state][1]]) for state, own in enumerate(costs)]
    return tuple(costs)


def costs_before(turn: int, after: Costs) -> Costs:
    """``costs_at`` without their common part, so that vectors that differ by a constant are equal."""
    costs = costs_at(turn, after)
    return tuple([c - min(costs) for c in costs])


@lru_cache(1 << 16)
def best_edits(turn: int, after: Costs, state: int) -> tuple[str, int]:
    """The cheapest edits at a turn, and the state after them: turns put in before it, and what is done to it.

    Among equally cheap edits the first in the alphabet is taken.
    """
    costs, edits = costs_at(turn, after), ""
    while True:
        cheapest = [(edit, following) for cost, edit, following in options(turn, after, state) if cost == costs[state]]
        if INSERT + costs[EXPECTED[state][1]] == costs[state]:
            cheapest.append(("I", EXPECTED[state][1]))
        edit, state = min(cheapest)
        edits += edit
        if edit != "I":
            return edits, state


def run_back(turns: bytes, after: Costs, guessed: Costs | None = None, before: Costs | None = None) -> Costs:
    """Costs before the first of ``turns``. If an earlier run from ``guessed`` gave ``before``, only as far as the two differ."""
    for turn in reversed(turns):
        if guessed is not None:
            if after == guessed:
                return before
            guessed = costs_before(turn, guessed)
        after = costs_before(turn, after)
    return after


def trace(turns: bytes, after: Costs, state: int) -> tuple[str, int]:
    """The edits from ``state`` on, and the state after them."""
    costs = [after]
    for turn in reversed(turns):
        costs.append(costs_before(turn, costs[-1]))
    edits = []
    for turn, rest in zip(turns, reversed(costs[:-1])):
        edit, state = best_edits(turn, rest, state)
        edits.append(edit)
    return "".join(edits), state


def _clean(turns: DataFrame) -> DataFrame:
    """Turns with the columns they are ordered by; texts that are equal have equal ``a`` and ``b``."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(
        "conv_id", F.col("turn").isNotNull().alias("dated"), F.coalesce(F.col("turn").cast("bigint"), F.lit(0)).alias("at"),
        F.coalesce("role", F.lit("")).alias("role"), F.xxhash64(text).alias("a"), F.hash(text).alias("b"), text.alias("text"),
    )


ORDER = ("dated", "at", "role", "a", "b")
_BLANK = r"\A[ \t-\r]*\z"
_OPEN_END = r"[^.!? \t-\r][ \t-\r]*\z"


def _coded(clean: DataFrame) -> DataFrame:
    """One row per distinct turn: ``code`` and how many ``copies`` it has."""
    fault = F.when(F.col("text").rlike(_BLANK), 1).when(F.col("text").rlike(_OPEN_END), 3).otherwise(0)
    own = clean.select("conv_id", *ORDER, fault.alias("fault")).groupBy("conv_id", *ORDER, "fault").agg(F.count(F.lit(1)).alias("copies"))
    said = ["conv_id", "role", "a", "b"]
    first = own.groupBy(*said).agg(F.min(F.struct("dated", "at")).alias("first")).select(
        F.col("conv_id").alias("said_in"), *said[1:], "first.*", F.lit(True).alias("is_first")
    )
    fault = F.when((F.col("fault") == 1) | F.col("is_first"), F.col("fault")).otherwise(2)
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, INITIALS[1:])), F.substring("role", 1, 1)), F.lit(0))
    own, first = own.alias("own"), first.alias("first")
    same = F.col("conv_id").eqNullSafe(F.col("said_in"))
    for name in ORDER:
        same = same & (F.col(f"own.{name}") == F.col(f"first.{name}"))
    joined = own.join(first, same, "left").select("own.*", "is_first")
    return joined.select("conv_id", *ORDER, (fault * 4 + initial).cast("int").alias("code"), "copies")


def _chunks(coded: DataFrame, most: int) -> DataFrame:
    """Turns as bytes, in order, in chunks of ``most`` at most: ``conv_id, chunk, turns``. Chunk numbers rise and are unique."""
    kind = coded.schema["conv_id"].dataType.simpleString()

    def pack(batches):
        number = TaskContext.get().partitionId() << 40  # ranges are numbered in order
        own, held = None, bytearray()
        for batch in batches:
            rows = []
            for conv, code, copies in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "code", "copies"))):
                if held and conv != own:
                    rows.append((own, number, bytes(held)))
                    number, held = number + 1, bytearray()
                own = conv
                held.append(code)
                copy = code if FAULTS[code >> 2] == "blank" else DUPLICATE + code % 4
                again = copies - 1
                while again or len(held) == most:
                    part = min(again, most - len(held))
                    held += bytes([copy]) * part
                    again -= part
                    if len(held) == most:
                        rows.append((own, number, bytes(held)))
                        number, held = number + 1, bytearray()
            yield _chunk_batch(rows, batch.schema.field("conv_id").type)
        if held:
            yield _chunk_batch([(own, number, bytes(held))], batch.schema.field("conv_id").type)

    ordered = coded.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER)
    return ordered.select("conv_id", "code", "copies").mapInArrow(pack, f"conv_id {kind}, chunk bigint, turns binary")


def _chunk_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    conv, number, turns = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_pydict(
        {"conv_id": pa.array(conv, kind), "chunk": pa.array(number, pa.int64()), "turns": pa.array(turns, pa.binary())}
    )


def _settle(chunks: DataFrame, names: tuple[str, str], neighbour: Callable[[str], Column], edge: Column, work: Callable, kind: str) -> DataFrame:
    """Run ``work`` on every chunk, and again on those whose neighbour doesn't end as was assumed, until all agree.

    ``names`` are the columns for what a chunk is given and what it gives;
    ``edge`` is what the last one of a conversation, which has no neighbour, is given.
    """
    given, gives = names
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in chunks.schema if f.name not in names)}, {given} {kind}, {gives} {kind}"

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            rows = [work(row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([batch.schema.field(n) for n in batch.schema.names if n != "due"]))

    state = chunks
    while True:
        beside = state.select("chunk", F.coalesce(neighbour(gives), edge).alias("due"))
        asked = state.join(beside, "chunk")
        differs = ~F.col("due").eqNullSafe(F.col(given))
        if not asked.where(differs).limit(1).count():
            return state
        again = asked.where(differs).select(*state.columns, "due").mapInArrow(run, schema)
        state = stored(asked.where(~differs).select(*state.columns).unionByName(again), "conversation-chunks")


def plan_edits(turns: DataFrame, chunk_turns: int = 1 << 16) -> DataFrame:
    """The cheapest edits of every conversation, in pieces: ``conv_id, chunk, turns, edits``.

    ``turns`` holds a byte per turn (its fault and initial) and ``edits`` the
    initials of what is done: Keep, Rerole, Delete, or Insert a turn before the next.
    """
    order = Window.partitionBy("conv_id").orderBy("chunk")
    packed = stored(_chunks(_coded(_clean(turns)), chunk_turns), "conversation-chunks")
    # A guess is what most chunks end with: any state may follow at no further cost.
    guess = F.array(*[F.lit(0)] * 4)
    guessed = packed.select("*", F.lit(None).cast("array<int>").alias("after"), F.lit(None).cast("array<int>").alias("before"))

    def back(row):
        due = tuple(row.pop("due"))
        known = (tuple(row["after"]), tuple(row["before"])) if row["before"] else (None, None)
        return row | {"after": list(due), "before": list(run_back(row["turns"], due, *known))}

    following = lambda column: F.when(F.lead("chunk").over(order).isNotNull(), F.coalesce(F.lead(column).over(order), guess))
    costed = _settle(guessed, ("after", "before"), following, F.array(*map(F.lit, AT_END)), back, "array<int>")

    entered = costed.select("conv_id", "chunk", "turns", "after", F.lit("").alias("edits"), *[F.lit(None).cast("int").alias(c) for c in ("enter", "leave")])

    def forth(row):
        due = row.pop("due")
        edits, leave = trace(row["turns"], tuple(row["after"]), due)
        return row | {"enter": due, "leave": leave, "edits": edits}

    # The guess for a chunk's first state: an assistant turn came before it.
    before = lambda column: F.when(F.lag("chunk").over(order).isNotNull(), F.coalesce(F.lag(column).over(order), F.lit(ASSISTANT)))
    traced = _settle(entered, ("enter", "leave"), before, F.lit(START), forth, "int")
    # A conversation that ends with a user or system turn gets the missing turns.
    missing = F.when(F.lead("chunk").over(order).isNotNull(), 0).otherwise(F.get(F.array(*[F.lit(c // INSERT) for c in AT_END]), F.col("leave")))
    ends = traced.select("chunk", missing.alias("missing"))
    return traced.join(ends, "chunk").select(
        "conv_id", "chunk", "turns", F.concat("edits", F.repeat(F.lit("I"), F.col("missing"))).alias("edits")
    )


def repair_conversations(turns: DataFrame, chunk_turns: int = 1 << 16) -> DataFrame:
    """Every turn of ``turns`` (``conv_id, turn, role, text``) with what is done to it, and the turns put in.

    Returns ``conv_id, turn, role, text, fault, edit, new_role``.  ``fault`` is
    blank (no character but white space), duplicate (role and text stood
    earlier in the conversation), truncated (no sentence mark at the end) or
    null.  ``edit`` is K (kept), R (gets ``new_role``), D (left out) or I (put
    in, with an empty text and no ``turn``).  The mended conversation is the
    ``new_role`` and text of all rows but D.

    Each partition holds whole conversations, one after another and in order:
    by turn, nulls first; turns with equal numbers go by role and then by a
    hash of the text.  A null role or text counts as empty.  Rows without a
    ``conv_id`` are one conversation.  Other columns are not read.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    plan = plan_edits(turns, chunk_turns).select(
        "conv_id", F.lit(0).alias("part"), F.lit(False).alias("dated"), F.col("chunk").alias("at"), F.lit("").alias("role"),
        F.lit(0).cast("bigint").alias("a"), F.lit(0).alias("b"), F.col("edits").alias("text"), "turns",
    )
    said = _clean(turns).select("conv_id", F.lit(1).alias("part"), *ORDER, "text", F.lit(None).cast("binary").alias("turns"))
    rows = plan.unionByName(said).repartition("conv_id").sortWithinPartitions("conv_id", "part", *ORDER)
    names = ["conv_id", "turn", "role", "text", "fault", "edit", "new_role"]

    def mend(batches):
        edits, codes, at, edit_at, state = [], [], 0, 0, START
        own, planned = object(), False
        for batch in text_slices(batches):
            out = []

            def put_in():
                nonlocal edit_at, state
                while edit_at < len(edits) and edits[edit_at] == "I":
                    role, state = EXPECTED[state]
                    out.append((own, None, "", "", None, "I", role))
                    edit_at += 1

            for row in batch.select(["conv_id", "part", "dated", "at", "role", "text", "turns"]).to_pylist():
                if row["part"] == 0:
                    if not planned or row["conv_id"] != own:
                        edits, codes, at, edit_at, state = "", b"", 0, 0, START
                    own, planned = row["conv_id"], True
                    edits, codes = edits + row["text"], codes + row["turns"]
                    continue
                planned = False
                put_in()
                edit, fault = edits[edit_at], FAULTS[codes[at] >> 2] or None
                at, edit_at = at + 1, edit_at + 1
                role = row["role"]
                if edit == "R":
                    role, state = EXPECTED[state]
                elif edit == "K":
                    state = NEXT[state, role[0]]
                out.append((own, row["at"] if row["dated"] else None, row["role"], row["text"], fault, edit, None if edit == "D" else role))
                if at == len(codes):
                    put_in()
            columns = list(zip(*out)) or [()] * len(names)
            kinds = [batch.schema.field("conv_id").type, pa.int64(), *[pa.string()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return rows.mapInArrow(mend, f"conv_id {kind}, turn bigint, role string, text string, fault string, edit string, new_role string")


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of what ``repair_conversations`` returned, whose partitions and order are used as they are.

    ``gaps``: turn numbers missing between the least and the greatest;
    ``blank, duplicate, truncated``: turns with that fault; ``illegal``:
    neighbouring turns whose roles may not follow each other; ``cost`` and
    ``audit``: the edits and what they cost; ``repaired_sha256``: digest of the
    mended conversation, a line ``role:text`` per turn.  Texts are read as a
    stream, so a conversation may be longer than memory.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    prices = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}

    def summarise(batches):
        known = None

        def finished():
            conv, turns, faults, illegal, edits, digest = (known[k] for k in ("conv", "turns", "faults", "illegal", "edits", "digest"))
            gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
            audit = edits.decode()
            cost = sum(price * audit.count(edit) for edit, price in prices.items()) + TRUNCATED * known["left_open"]
            return (conv, gaps, *(faults[f] for f in FAULTS[1:]), illegal, cost, audit, digest.hexdigest())

        def batch_of(rows, kind):
            kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 9, kinds)], names)

        for batch in text_slices(batches):
            rows = []
            for row in batch.to_pylist():
                if known is None or known["conv"] != row["conv_id"]:
                    if known:
                        rows.append(finished())
                    known = {
                        "conv": row["conv_id"], "turns": None, "faults": dict.fromkeys(FAULTS[1:], 0), "illegal": 0, "edits": bytearray(),
                        "digest": hashlib.sha256(), "left_open": 0, "initial": None, "empty": True,
                    }
                edit, fault = row["edit"], row["fault"]
                known["edits"] += edit.encode()
                if edit != "I":
                    if (turn := row["turn"]) is not None:
                        first, last, distinct = known["turns"] or (turn, None, 0)
                        known["turns"] = first, turn, distinct + (turn != last)
                    if fault:
                        known["faults"][fault] += 1
                        known["left_open"] += fault == "truncated" and edit != "D"
                    initial = row["role"][:1]
                    known["illegal"] += known["initial"] is not None and known["initial"] + initial not in ("su", "ua", "au")
                    known["initial"] = initial
                if edit != "D":
                    line = f"{row['new_role']}:{row['text']}".encode()
                    known["digest"].update(line if known["empty"] else b"\n" + line)
                    known["empty"] = False
            yield batch_of(rows, batch.schema.field("conv_id").type)
            kind_of_id = batch.schema.field("conv_id").type
        if known:
            yield batch_of([finished()], kind_of_id)

    return repaired.mapInArrow(
        summarise, f"conv_id {kind}, " + ", ".join(f"{n} bigint" for n in names[1:7]) + ", audit string, repaired_sha256 string"
    )
