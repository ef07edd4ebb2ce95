"""Repair of conversations whose turns are damaged or out of order.

A conversation should have an optional system turn and then pairs of a user and
an assistant turn. Turns may be kept, given another role, deleted or inserted,
each at a cost, and the cheapest edits are wanted.

What matters of a turn is its role and its fault: one letter. A conversation's
letters are its signature. Signatures are read from their end, in the order of
their ends, so those that end alike share the nodes of an automaton. Each node
knows, for every state that the grammar can be in before it, the least cost from
there on and the best edits. A node is computed once for all conversations of a
task that share it, and only the nodes of one signature are held at a time.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltaic.session import stage_table

SPACES = " \t\n\x0b\x0c\r"
#: Numbers of turns that are put in order together; a longer conversation is cut into such slices.
SLICE_TURNS = 1024

FAULTS = ["none", "truncated", "blank", "duplicate"]
ROLES = "sua?"  # initials of system, user and assistant, and any other role
LETTERS = "ABCDEFGHIJKLMNOP"  # letter 4 * fault + role
INITIALS = str.maketrans(LETTERS, ROLES * len(FAULTS))

# States of the grammar, by what was written last: nothing, system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
NEXT_TURN = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(NOTHING, "s"): SYSTEM} | {(state, NAMES[after][0]): after for state, after in NEXT_TURN.items()}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # costs


class Tail(NamedTuple):
    """What a node says of each state before it: cost beyond the cheapest state, and place of its best edits in ASCII order."""

    costs: tuple[int, ...]
    places: tuple[int, ...]


class Node(NamedTuple):
    cost: int  # of the cheapest state
    tail: Tail
    moves: tuple[tuple[str, int], ...]  # for each state, the edits up to this turn and the state after them


#: After the last turn only inserts are left: none, or what completes the pair.
LAST_MOVES = (("", NOTHING), ("II", ASSISTANT), ("I", ASSISTANT), ("", ASSISTANT))
END = Node(0, Tail((0, 2 * INSERT, INSERT, 0), (0, 2, 1, 0)), LAST_MOVES)


@functools.cache
def before(letter: str, tail: Tail) -> Node:
    """The node of a turn in front of a tail: for each state the cheapest edits, ties to the first in ASCII order."""
    fault, role = divmod(LETTERS.index(letter), len(ROLES))
    extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
    best = []
    for start in STATES:
        ways = []
        state = start
        for inserts in range(3):  # more would only add whole pairs
            edits = [("D", DELETE, state)]
            if FAULTS[fault] in ("none", "truncated"):
                edits.append(("R", REROLE + extra, NEXT_TURN[state]))
                if (state, ROLES[role]) in KEPT:
                    edits.append(("K", extra, KEPT[state, ROLES[role]]))
            for edit, cost, after in edits:
                ways.append((inserts * INSERT + cost + tail.costs[after], "I" * inserts + edit, tail.places[after], after))
            state = NEXT_TURN[state]
        best.append(min(ways))
    least = min(way[0] for way in best)
    order = sorted({way[1:3] for way in best})  # no edits of a turn begin with those of another way, so this orders whole audits
    tail = Tail(tuple(way[0] - least for way in best), tuple(order.index(way[1:3]) for way in best))
    return Node(least, tail, tuple((way[1], way[3]) for way in best))


class SharedEnds:
    """The automaton's nodes for one signature, from its end; the next signature keeps those of the end they share."""

    def __init__(self) -> None:
        self.signature, self.nodes, self.sums = "", [END], [0]

    def audit(self, signature: str) -> tuple[int, str]:
        """Least cost and edits of a signature."""
        shared = 0
        for old, new in zip(reversed(self.signature), reversed(signature)):
            if old != new:
                break
            shared += 1
        del self.nodes[shared + 1 :], self.sums[shared + 1 :]
        for letter in reversed(signature[: len(signature) - shared]):
            node = before(letter, self.nodes[-1].tail)
            self.nodes.append(node)
            self.sums.append(self.sums[-1] + node.cost)
        self.signature = signature
        state, edits = NOTHING, []
        for node in reversed(self.nodes):
            step, state = node.moves[state]
            edits.append(step)
        return self.sums[-1] + self.nodes[-1].tail.costs[NOTHING], "".join(edits)


def in_order(turns: DataFrame) -> DataFrame:
    """The columns that place and describe a turn; nulls in ``role`` and ``text`` become one space."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), F.md5(F.concat_ws("\0", role, text)).alias("content"), text.alias("text"))


def signatures(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``signature`` and ``gaps``, the numbers missing between its turns."""
    written = F.rtrim("text", F.lit(SPACES))
    fault = F.when(written == "", 2).when(F.substring(written, -1, 1).isin(".", "!", "?"), 0).otherwise(1)
    role = F.coalesce(F.nullif(F.instr(F.lit(ROLES[:3]), F.substring("role", 1, 1)), F.lit(0)), F.lit(4)) - 1
    role = F.when(F.col("role") == "", 3).otherwise(role)
    narrow = in_order(turns).select("conv_id", "turn", "role", "content", fault.alias("fault"), role.alias("initial"))
    again = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy("turn")) > 1
    fault = F.when((F.col("fault") != 2) & again, 3).otherwise(F.col("fault"))
    letter = F.substring(F.lit(LETTERS), 4 * fault + F.col("initial") + 1, F.lit(1))
    rows = narrow.withColumn("letter", letter).withColumn("slice", F.floor(F.col("turn") / SLICE_TURNS))
    rows = rows.groupBy("conv_id", "slice").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "content", "letter"))).alias("turns"))
    slices = rows.select(
        "conv_id", "slice", F.array_join("turns.letter", "").alias("part"), F.array_min("turns.turn").alias("first"),
        F.array_max("turns.turn").alias("last"), F.size(F.array_compact(F.array_distinct("turns.turn"))).alias("different"),
    )
    parts = F.sort_array(F.collect_list(F.struct("slice", "part")))
    gaps = F.coalesce(F.max("last") - F.min("first") + 1 - F.sum("different"), F.lit(0))
    return slices.groupBy("conv_id").agg(F.array_join(parts["part"], "").alias("signature"), gaps.alias("gaps"))


PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The faults of every conversation and its cheapest repair.

    Turns are in the order of ``turn``, nulls first, then of role and a hash of
    role and text. A turn without any character but white space is ``blank``; one
    with the role and text of an earlier turn is a ``duplicate``; one that does
    not end in ``.``, ``!`` or ``?`` is ``truncated``. The first that applies
    counts. ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` the neighbours that no good conversation has.

    ``audit`` has one letter for each edit: K keeps a turn, R makes it the user's
    or assistant's (cost 2), D deletes it (3), I inserts an empty turn (2). Blank
    and duplicate turns are always deleted; a truncated one that stays costs 1.

    Null roles and texts count as one space; other columns are not looked at. An
    empty table gives no rows.
    """
    found = stage_table(signatures(turns).withColumn("ending", F.reverse("signature")), "signatures")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = SharedEnds()
        known: tuple[str | None, tuple] = (None, ())
        for batch in batches:
            plans = []
            for conv_id, gaps, signature in zip(*(c.to_pylist() for c in batch.columns)):
                if signature != known[0]:
                    truncated, blank, duplicate = (sum(map(signature.count, LETTERS[4 * f : 4 * f + 4])) for f in (1, 2, 3))
                    legal = sum(map(signature.translate(INITIALS).count, ("su", "ua", "au")))
                    known = signature, (blank, duplicate, truncated, len(signature) - 1 - legal, *automaton.audit(signature))
                plans.append((conv_id, gaps, *known[1]))
            if plans:
                names = [c.split()[0] for c in PLAN.split(", ")]
                yield pa.record_batch([pa.array(c) for c in zip(*plans)], names=names)

    alike = found.repartitionByRange("ending", "conv_id").sortWithinPartitions("ending")  # a common signature is spread over tasks
    return alike.select("conv_id", "gaps", "signature").mapInArrow(plan, PLAN)


def edited(turns: Iterable[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """Role and text of the turns after the edits of an audit."""
    state, turns = NOTHING, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        state = KEPT[state, role[:1]] if edit == "K" else NEXT_TURN[state]
        yield (role if edit == "K" else NAMES[state]), text


def with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Every conversation's audit (in ``text``, without a role) and then its turns, in one task and in order."""
    rows = in_order(turns).withColumn("is_turn", F.lit(True))
    heads = plans.select("conv_id", F.col("audit").alias("text"), F.lit(False).alias("is_turn"))
    both = heads.unionByName(rows, allowMissingColumns=True).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", "is_turn", "turn", "role", "content").select("conv_id", "is_turn", "role", "text")


def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple[str, str]]]]:
    """Each conversation's id and its repaired turns, read as they are taken; a conversation is never held as a whole."""
    rows = (row for batch in batches for k in range(0, batch.num_rows, 500) for row in zip(*(c.to_pylist() for c in batch.slice(k, 500).columns)))
    for conv_id, _, _, audit in rows:  # a head; ``edited`` then takes as many turns as the audit has edits of turns
        yield conv_id, edited(((role, text) for _, _, role, text in rows), audit)


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, ``turn`` (from 0 without gaps), ``role`` and ``text``. Inserted turns have an empty text."""

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for conv_id, repaired in conversations(batches):
            for turn, (role, text) in enumerate(repaired):
                held.append((conv_id, turn, role, text))
                if len(held) == 500:
                    yield pa.record_batch([pa.array(c) for c in zip(*held)], names=["conv_id", "turn", "role", "text"])
                    held = []
        if held:
            yield pa.record_batch([pa.array(c) for c in zip(*held)], names=["conv_id", "turn", "role", "text"])

    return with_plans(turns, plans).mapInArrow(repair, "conv_id long, turn long, role string, text string")


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """SHA-256 of every repaired conversation, written as lines ``role:text``: ``conv_id`` and ``repaired_sha256``."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, str]] = []
        for conv_id, repaired in conversations(batches):
            whole = hashlib.sha256()
            for n, (role, text) in enumerate(repaired):
                whole.update(f"{chr(10) if n else ''}{role}:{text}".encode())
            found.append((conv_id, whole.hexdigest()))
        if found:
            yield pa.record_batch([pa.array(c) for c in zip(*found)], names=["conv_id", "repaired_sha256"])

    return with_plans(turns, plans).mapInArrow(digest, "conv_id long, repaired_sha256 string")
