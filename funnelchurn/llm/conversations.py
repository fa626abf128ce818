"""Repair of conversations whose turns are missing, repeated, empty or out of order.

A good conversation is an optional system turn and then user and assistant in turn. Each broken one gets
the cheapest edits that make it so. A turn matters to the edits only by its role and its fault, hence a
conversation is a short string over few symbols, and conversations have long stretches in common. These
become grammar rules by repeated replacement of the most frequent pair of symbols (Re-Pair). Each rule
gets one matrix with the cheapest edits between any two states of a conversation, the min-plus product
of the matrices of its two parts, and every conversation with that stretch uses it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What a turn may hold without being more than blank.
_SPACE = " \t\n\x0b\x0c\r"
_INITIALS = "sua"
_FAULTS = ("", "blank", "duplicate", "truncated")
#: Costs of a new role, a deletion, an insertion, and of keeping a truncated turn.
_REROLE, _DELETE, _INSERT, _TRUNCATED = 2, 3, 2, 1
#: States: nothing yet, after a system, a user and an assistant turn; and the state after a turn that
#: follows by the rule. A conversation may end in the first and the last state.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
#: A pair of symbols becomes a rule if it occurs this often among the different conversations of a batch.
_LEAST_USE = 8

# An audit is a rope: the initials of edits, or a pair of ropes. A matrix holds for each two states the
# cost and the audit of the cheapest way from one to the other, or None.
Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def _precedes(a: Rope, b: Rope) -> bool:
    """Whether ``a`` comes before ``b`` as text. Parts that both share aren't walked."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, str) and isinstance(y, str):
            n = min(len(x), len(y))
            if x[:n] != y[:n]:
                return x < y
            x, y = x[n:], y[n:]
            left += [x] if x else []
            right += [y] if y else []
        else:
            left += [x] if isinstance(x, str) else [x[1], x[0]]
            right += [y] if isinstance(y, str) else [y[1], y[0]]
    return bool(right)


def _text(rope: Rope) -> str:
    parts, open_ = [], [rope]
    while open_:
        part = open_.pop()
        if isinstance(part, str):
            parts.append(part)
        else:
            open_ += [part[1], part[0]]
    return "".join(parts)


def _then(a: Matrix, b: Matrix) -> Matrix:
    """Min-plus product: the cheapest edits of two stretches after each other. Of equally cheap ones
    those first in the alphabet win; none is the beginning of another, as it would be cheaper."""
    out: Matrix = [[None] * 4 for _ in range(4)]
    for i in range(4):
        for k in range(4):
            if a[i][k] is None:
                continue
            cost, audit = a[i][k]
            for j in range(4):
                if b[k][j] is None:
                    continue
                total, best = cost + b[k][j][0], out[i][j]
                if best is None or total <= best[0]:
                    rope = (audit, b[k][j][1])
                    if best is None or total < best[0] or _precedes(rope, best[1]):
                        out[i][j] = (total, rope)
    return out


def _insertions() -> Matrix:
    """No, one or two new turns; with more, a conversation would only be back where it was."""
    out: Matrix = [[None] * 4 for _ in range(4)]
    for state in range(4):
        out[state][state] = (0, "")
        out[state][_NEXT[state]] = (_INSERT, "I")
        if _NEXT[_NEXT[state]] != state:
            out[state][_NEXT[_NEXT[state]]] = (2 * _INSERT, "II")
    return out


def _turn(initial: int, fault: int) -> Matrix:
    """Insertions, and then one edit of a turn with the given role and fault."""
    edit: Matrix = [[None] * 4 for _ in range(4)]
    for state in range(4):
        edit[state][state] = (_DELETE, "D")
        if _FAULTS[fault] in ("blank", "duplicate"):
            continue
        extra = _TRUNCATED if _FAULTS[fault] == "truncated" else 0
        after = _NEXT[state]
        edit[state][after] = (extra, "K") if initial + 1 == after else (extra + _REROLE, "R")
        if initial + 1 == _SYSTEM and state == _START:
            edit[state][_SYSTEM] = (extra, "K")
    return _then(_insertions(), edit)


def _compress(sequences: list[np.ndarray], symbols: int) -> tuple[list[np.ndarray], list[tuple[int, int]]]:
    """Replace frequent pairs in all sequences; the n-th pair becomes the symbol ``symbols + n``."""
    x = np.concatenate([np.append(s, -1) for s in sequences]).astype(np.int64)
    rules: list[tuple[int, int]] = []
    while len(x) > 1:
        size = symbols + len(rules)
        inside = (x[:-1] >= 0) & (x[1:] >= 0)
        pair = np.where(inside, x[:-1] * size + x[1:], size * size)
        counts = np.bincount(pair, minlength=size * size + 1)[:-1]
        best = int(counts.argmax())
        if counts[best] < _LEAST_USE:
            break
        at = np.flatnonzero(pair == best)
        if best // size == best % size:  # in a run of equal symbols, only every other pair
            run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        rules.append((best // size, best % size))
        x[at] = size
        x = np.delete(x, at + 1)
    ends = np.flatnonzero(x < 0)
    return np.split(x, ends + 1)[:-1], rules


def cheapest_edits(conversations: list[str]) -> dict[str, tuple[int, str]]:
    """Cost and audit for each different string of marks, as ``_MARK`` writes them."""
    different = list(dict.fromkeys(conversations))
    if not different:
        return {}
    matrices = [_turn(i // 4, i % 4) for i in range(16)]
    # Marks that need the same edits are one symbol.
    symbol = np.array([1 if i % 4 in (1, 2) else i for i in range(16)])
    sequences, rules = _compress(
        [symbol[np.frombuffer(c.encode(), np.uint8) - 65] for c in different], len(matrices))
    for left, right in rules:
        matrices.append(_then(matrices[left], matrices[right]))
    found = {}
    for marks, sequence in zip(different, sequences):
        level = [matrices[s] for s in sequence[:-1]] + [_insertions()]
        while len(level) > 1:  # in pairs, so that ropes stay shallow
            level = [_then(*level[i:i + 2]) if i + 1 < len(level) else level[i]
                     for i in range(0, len(level), 2)]
        ends = [e for e in (level[0][_START][_START], level[0][_START][_ASSISTANT]) if e]
        cost = min(e[0] for e in ends)
        found[marks] = cost, min(_text(e[1]) for e in ends if e[0] == cost)
    return found


def _repaired(marks: str, audit: str) -> list[dict]:
    """For each turn of a repaired conversation its place in the old one (null if new) and its new role
    (null if kept)."""
    turns, place, following = [], 0, "user"
    for edit in audit:
        if edit in "IR":
            role = following
            turns.append({"place": None if edit == "I" else place, "role": role})
        elif edit == "K":
            role = {1: "user", 2: "assistant"}.get((ord(marks[place]) - 65) // 4, "system")
            turns.append({"place": place, "role": None})
        place += edit != "I"
        if edit != "D":
            following = "assistant" if role == "user" else "user"
    return turns


_PLAN = ("blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
         "turns array<struct<place int, role string>>")


def _plans(column: pa.Array) -> pa.Array:
    conversations = column.to_pylist()
    edits = cheapest_edits(conversations)
    rows = []
    for marks in conversations:
        codes = np.frombuffer(marks.encode(), np.uint8) - 65
        role, fault = codes // 4, np.bincount(codes % 4, minlength=4)
        before, after = role[:-1], role[1:]
        legal = (after == 1) & ((before == 0) | (before == 2)) | (after == 2) & (before == 1)
        cost, audit = edits[marks]
        rows.append({"blank": fault[1], "duplicate": fault[2], "truncated": fault[3],
                     "illegal": int((~legal).sum()), "cost": cost, "audit": audit,
                     "turns": _repaired(marks, audit)})
    count = pa.int64()
    return pa.array(rows, pa.struct([
        *((name, count) for name in ("blank", "duplicate", "truncated", "illegal", "cost")),
        ("audit", pa.string()),
        ("turns", pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())])))]))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Find the faults of each conversation and make the cheapest edits that mend it.

    ``turns`` has ``conv_id``, ``turn`` (a number), ``role`` and ``text``; other columns are ignored. A
    null role or text counts as one space, rows with a null ``conv_id`` are one conversation. Turns are
    taken by number, those without one first, equal numbers by role and text.

    A turn is blank, a duplicate (role and text occurred before) or truncated (no ``.``, ``!`` or ``?``
    at its end); the first that holds counts. Blank turns and duplicates are deleted. A role counts by
    its first letter. Keeping a turn is free (truncated: 1), a new role costs 2, a deletion 3, a new
    empty turn 2. Of equally cheap repairs the one whose audit is first in the alphabet is taken.

    Returns for each conversation: ``conv_id``; the numbers of missing turn numbers (``gaps``), of turns
    with each fault, and of turns whose role can't follow the one before (``illegal``); ``cost``;
    ``audit``, one letter for each edit (Keep, Rerole, Delete, Insert); and the repaired ``turns``, an
    array of role and text. A conversation is one row of the result and has to fit into a task.
    """
    def filled(name: str):
        return F.coalesce(F.col(name), F.lit(" ")).alias(name)

    rows = turns.select("conv_id", "turn", filled("role"), filled("text")).repartition("conv_id")
    ending = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = F.when(ending == "", 1).when(F.col("copy") > 1, 2).when(
        ~ending.isin(".", "!", "?"), 3).otherwise(0)
    role = F.instr(F.lit(_INITIALS), F.left("role", F.lit(1)))
    role = F.when((F.col("role") == "") | (role == 0), 3).otherwise(role - 1)
    marked = rows.withColumn("copy", copy).withColumn("mark", F.char(65 + 4 * role + fault))
    whole = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.struct("turn", "role", "text", "copy", "mark"))).alias("old"))
    numbers = F.filter(F.col("old.turn"), lambda t: t.isNotNull())
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers))
    planned = whole.select(
        "conv_id", "old", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        F.arrow_udf(_plans, _PLAN)(F.array_join("old.mark", "")).alias("plan"))
    new = F.transform("plan.turns", lambda t: F.struct(
        F.coalesce(t["role"], F.get("old", t["place"])["role"]).alias("role"),
        F.coalesce(F.get("old", t["place"])["text"], F.lit("")).alias("text")))
    return planned.select("conv_id", "gaps", "plan.blank", "plan.duplicate", "plan.truncated",
                          "plan.illegal", "plan.cost", "plan.audit", new.alias("turns"))
