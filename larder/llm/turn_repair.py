"""Cheapest repair of a conversation's turns, so that user and assistant alternate.

Each turn becomes a symbol for its role and fault. Equal neighbours form a run, and a run
acts on the costs of the rest of a conversation like a matrix in min-plus arithmetic, so
long runs are passed by powers of two that are worked out once. Then the edits are read
off from the front, again run by run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.work import numbered, written
from larder.operators.joins import lookup_side

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1

# Where a repaired conversation stands: at its start, after the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# The state that the only possible new turn leads to.
ANSWER = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ENDS = (START, ASSISTANT)
FAR = 1 << 60

# A symbol is the fault (b blank, d repeated, t truncated, k none) and the role's initial (x for any but s, u and a).
SYMBOL_LENGTH = 2
LETTER = {USER: "u", ASSISTANT: "a"}
# Turns whose symbols are gathered at once.
BLOCK = 100_000


def _moves(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """What may happen to a turn: letter of the edit, cost and next state."""
    moves = [("D", DELETE, state)]
    if symbol[0] in "bd":
        return moves
    extra = TRUNCATED if symbol[0] == "t" else 0
    answer = ANSWER[state]
    if symbol[1] == LETTER[answer]:
        moves.append(("K", KEEP + extra, answer))
    elif symbol[1] == "s" and state == START:
        moves.append(("K", KEEP + extra, SYSTEM))
    moves.append((LETTER[answer].upper(), REROLE + extra, answer))
    return moves


@lru_cache(maxsize=None)
def _power(symbol: str, k: int) -> tuple[tuple[int, ...], ...]:
    """Least cost from each state to each state over ``2**k`` turns of one symbol, with insertions before each."""
    states = range(4)
    if k:
        half = _power(symbol, k - 1)
        return tuple(tuple(min(half[i][m] + half[m][j] for m in states) for j in states) for i in states)
    out = [[FAR] * 4 for _ in states]
    for i in states:
        cost, state = 0, i
        for _ in states:
            for _, c, j in _moves(symbol, state):
                out[i][j] = min(out[i][j], cost + c)
            cost, state = cost + INSERT, ANSWER[state]
    return tuple(map(tuple, out))


def _before(symbol: str, n: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end from each state before ``n`` turns of ``symbol``, given those after them."""
    for k in range(n.bit_length()):
        if n >> k & 1:
            step = _power(symbol, k)
            after = tuple(min(step[i][j] + after[j] for j in range(4)) for i in range(4))
    return after


@lru_cache(maxsize=4096)
def _edits(symbol: str, n: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The edits of ``n`` equal turns, each ended by ``|``, and the state they lead to.

    ``after`` has the costs after them, less the smallest. Of equally cheap edits, those
    with the first letters in the alphabet are taken: delete, insert, keep, rerole.
    """
    if n > 1:
        half = 1 << (n - 1).bit_length() - 1
        middle = _before(symbol, n - half, after)
        first, state = _edits(symbol, half, state, _level(middle))
        second, state = _edits(symbol, n - half, state, after)
        return first + second, state
    text, rest = "", _before(symbol, 1, after)
    while True:
        fits = {letter: to for letter, cost, to in _moves(symbol, state) if cost + after[to] == rest[state]}
        if "D" in fits:
            return text + "D|", fits["D"]
        if INSERT + rest[ANSWER[state]] == rest[state]:
            text, state = text + LETTER[ANSWER[state]], ANSWER[state]
            continue
        letter = min(fits, key="KUA".index)
        return text + letter + "|", fits[letter]


def _level(costs: tuple[int, ...]) -> tuple[int, ...]:
    least = min(costs)
    return tuple(c - least for c in costs)


def repair(symbols: str) -> tuple[int, str]:
    """Least cost of a repair, and the edits of every turn, each ended by ``|``.

    ``K`` keeps a turn, ``U`` and ``A`` give it to the user or the assistant, ``D`` deletes it,
    and ``u`` and ``a`` insert an empty turn before it. Insertions at the end follow the last ``|``.
    """
    turns = (symbols[i : i + SYMBOL_LENGTH] for i in range(0, len(symbols), SYMBOL_LENGTH))
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(turns)]
    costs = []
    for state in range(4):
        cost = 0
        while state not in ENDS:
            cost, state = cost + INSERT, ANSWER[state]
        costs.append(cost)
    after = [tuple(costs)]
    for symbol, n in reversed(runs):
        after.append(_before(symbol, n, after[-1]))
    out, state = [], START
    for (symbol, n), rest in zip(runs, reversed(after[:-1]), strict=True):
        text, state = _edits(symbol, n, state, _level(rest))
        out.append(text)
    while state not in ENDS:
        out.append(LETTER[ANSWER[state]])
        state = ANSWER[state]
    return after[-1][START], "".join(out)


def _illegal(symbols: str) -> int:
    roles = symbols[1::SYMBOL_LENGTH]
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:], strict=False))


def _repair_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        symbols = batch.column("symbols").to_pylist()
        faults = [s[::SYMBOL_LENGTH] for s in symbols]
        found = [repair(s) for s in symbols]
        columns = {"conv_id": batch.column("conv_id"), "start": batch.column("start")}
        columns |= {name: pa.array([f.count(name[0]) for f in faults], pa.int64()) for name in ("blank", "duplicate", "truncated")}
        columns["illegal"] = pa.array([_illegal(s) for s in symbols], pa.int64())
        columns["cost"] = pa.array([cost for cost, _ in found], pa.int64())
        columns["edits"] = pa.array([edits for _, edits in found], pa.string())
        yield pa.RecordBatch.from_pydict(columns)


_FOUND = "conv_id long, start long, blank long, duplicate long, truncated long, illegal long, cost long, edits string"


def _fault(text: Column) -> Column:
    visible = F.regexp_replace(text, r"[\x20\x09-\x0D]+$", "")
    return F.when(visible == "", "b").when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), "t").otherwise("k")


def _initial(role: Column) -> Column:
    first = F.left(role, F.lit(1))
    return F.when(first.isin("s", "u", "a"), first).otherwise("x")


def _joined(key: str, text: str) -> Column:
    """The collected texts in the order of ``key``."""
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(key, text))), lambda x: x[text]), "")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find each conversation's faults and repair it at the least cost: its report and its repaired turns.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored. Turns come in
    the order of ``turn``, nulls first, then of role and text. A turn is blank if its text
    has no visible character, a duplicate if role and text came before in the conversation,
    and truncated if the text doesn't end in ``.``, ``!`` or ``?``; the first of these counts.
    A null role or text counts as one blank. Rows without ``conv_id`` are left out.

    Repaired, a conversation is empty, or a system turn may come first and then user and
    assistant alternate, the assistant last. Deleting a turn costs 3 and must be done to
    blank and duplicate ones; changing a role to user or assistant costs 2, as does
    inserting an empty turn; a truncated turn that stays costs 1.

    The report has ``conv_id, gaps`` (turn numbers missing between the least and the
    greatest), ``blank, duplicate, truncated, illegal`` (neighbours whose roles don't follow
    each other), ``cost`` and ``audit``: the edits' initials in order (delete, insert, keep,
    rerole), of equally cheap ones the first in the alphabet. The repaired turns have
    ``conv_id, position, step, role, text``, in order of position and step.

    Turns are numbered by range, so a conversation that holds most of the table is spread
    over many tasks; only two letters a turn of it come together.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    rows = written(numbered(rows, ["conv_id", "turn", "role", "text"], "turns"), "turns")
    facts = rows.select(
        "conv_id", "position", F.sha2(F.concat_ws("\0", "role", "text"), 256).alias("said"), _fault(F.col("text")).alias("fault"), _initial(F.col("role")).alias("initial")
    )
    said = facts.groupBy("conv_id", "said").agg(F.min("position").alias("first"), F.count("*").alias("times")).where("times > 1")
    known = lookup_side(written(said.drop("times"), "turns-said"))
    fault = F.when((F.col("fault") != "b") & (F.col("position") > F.col("first")), "d").otherwise(F.col("fault"))
    symbols = facts.join(known, ["conv_id", "said"], "left").select(
        "conv_id", "position", F.floor(F.col("position") / BLOCK).alias("block"), F.concat(fault, "initial").alias("symbol")
    )
    blocks = symbols.groupBy("conv_id", "block").agg(F.min("position").alias("start"), _joined("position", "symbol").alias("part"))
    whole = blocks.groupBy("conv_id").agg(F.min("start").alias("start"), _joined("block", "part").alias("symbols"))
    found = written(whole.mapInArrow(_repair_rows, _FOUND), "turns-repaired")

    numbers = rows.select("conv_id", "turn").where("turn is not null").distinct().groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count("*")).alias("gaps")
    )
    audit = F.translate("edits", "uaUA|", "IIRR")
    report = found.join(numbers, "conv_id", "left").select(
        "conv_id", F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", audit.alias("audit")
    )

    # What follows the last turn's mark is inserted after it.
    each = found.select("conv_id", "start", F.posexplode(F.split("edits", r"\|")).alias("nth", "edit")).where("edit <> '' and edit <> 'D'")
    each = written(each.select("conv_id", (F.col("start") + F.col("nth")).alias("position"), "edit"), "turns-edits")
    own = rows.select("conv_id", "position", "role", "text").join(lookup_side(each), ["conv_id", "position"])
    last = each.where(~F.col("edit").rlike("[KUAD]")).select("conv_id", "position", F.lit("").alias("role"), F.lit("").alias("text"), "edit")
    steps = own.unionByName(last).select("*", F.posexplode(F.split("edit", "")).alias("step", "letter")).where("letter not in ('', 'D')")
    role = F.when(F.lower("letter") == "u", "user").when(F.lower("letter") == "a", "assistant").otherwise(F.col("role"))
    text = F.when(F.col("letter").isin("u", "a"), "").otherwise(F.col("text"))
    return report, steps.select("conv_id", "position", "step", role.alias("role"), text.alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest, done = None, None, []
    for batch in batches:
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if conv_id != now or digest is None:
                if digest is not None:
                    done.append((now, digest.hexdigest()))
                now, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _digest_rows(done)
        done = []
    if digest is not None:
        yield _digest_rows([(now, digest.hexdigest())])


def _digest_rows(done: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"conv_id": pa.array([c for c, _ in done], pa.int64()), "sha256": pa.array([d for _, d in done], pa.string())})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's lines ``role:text``, for repaired turns.

    The digest of one conversation can only be worked out in order, so its turns stream
    through one task, which keeps none of them.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position", "step")
    return ordered.select("conv_id", "role", "text").mapInArrow(_digests, "conv_id long, sha256 string")
