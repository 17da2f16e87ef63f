"""Repairs conversations whose turns got lost, empty, repeated, cut off or given to the wrong speaker.

A well-formed conversation may open with a system message and then alternates user and
assistant, ending with the assistant. The cheapest edits that give this form are found by
a depth-first branch-and-bound search, and among equally cheap ones the alphabetically
first.

Rows are sorted once over all conversations and cut into blocks of at most 1024 rows. A
long conversation spans many blocks: each is searched by itself for every state it can
begin and end in, and a few numbers a block decide which of these searches fit together.
Texts never meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from runlens.session import materialize

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 3, 4, 3, 3  # cost of each edit; a cut-off message that stays adds CUT_OFF
BLOCK_BITS = 10

# What the messages so far end with: nothing, the system, the user or the assistant.
OPEN, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {OPEN: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NEXT = {OPEN: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
# What it takes to end a conversation properly: inserted messages and their cost.
CLOSING = {OPEN: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}


def _steps(row: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """(letter, cost, rows used, next state) of every edit. ``row``: the role's initial, then ``d`` (must go), ``t`` (cut off) or ``-``."""
    yield "D", DELETE, 1, state
    yield "I", INSERT, 0, NEXT[state]
    if row[1] != "d":
        extra = CUT_OFF if row[1] == "t" else 0
        if row[0] in FOLLOWS[state]:
            yield "K", KEEP + extra, 1, FOLLOWS[state][row[0]]
        yield "R", REROLE + extra, 1, NEXT[state]


def suffix_bounds(rows: list[str], ends: dict[int, tuple[int, str]]) -> list[dict[int, float]]:
    """For each place and state, at least this much must be paid for the rows from there on.

    Only costs are looked at, not letters, which makes the bounds tight and cheap: a
    looser bound lets the search of a few hundred damaged rows grow without end.
    """
    bounds: list[dict[int, float]] = []
    for i in range(len(rows), -1, -1):
        if i == len(rows):
            direct = {q: ends[q][0] if q in ends else float("inf") for q in NEXT}
        else:
            direct = {q: min(c + bounds[-1][to] for _, c, used, to in _steps(rows[i], q) if used) for q in NEXT}
        # One or two insertions reach every state that insertions can reach.
        once = {q: min(direct[q], INSERT + direct[NEXT[q]]) for q in NEXT}
        bounds.append({q: min(direct[q], INSERT + once[NEXT[q]]) for q in NEXT})
    return bounds[::-1]


def cheapest_edits(rows: list[str], start: int = OPEN, ends: dict[int, tuple[int, str]] | None = None) -> tuple[int, str] | None:
    """Cost and letters of the best edits: Keep, Rerole, Delete, Insert (before the next row).

    ``ends`` gives the states to end in, with cost and letters to add there; by
    default the conversation is closed properly. None if no edits lead there.
    """
    ends = CLOSING if ends is None else ends
    bounds = suffix_bounds(rows, ends)
    best: tuple[int, str] | None = None
    reached: dict[tuple[int, int], tuple[int, str]] = {(0, start): (0, "")}  # the best way to each row and state so far
    stack = [(0, "", 0, start)]
    while stack:
        cost, audit, i, state = stack.pop()
        least = cost + bounds[i][state]
        if least == float("inf") or reached[i, state] < (cost, audit) or best and (least, audit) > (best[0], best[1][:len(audit)]):
            continue
        if i == len(rows) and state in ends:
            found = (cost + ends[state][0], audit + ends[state][1])
            best = min(best or found, found)
        branches = []
        for letter, price, used, to in _steps(rows[i], state) if i < len(rows) else [("I", INSERT, 0, NEXT[state])]:
            way, node = (cost + price, audit + letter), (i + used, to)
            if node not in reached or way < reached[node]:
                reached[node] = way
                branches.append((way[0] + bounds[node[0]][to], way[1], way[0], *node))
        stack += [(c, a, at, to) for _, a, c, at, to in sorted(branches, reverse=True)]  # the most promising on top
    return best


def apply_edits(rows: list[str], start: int, audit: str) -> list[tuple[list[str], bool, str | None]]:
    """For each row: roles inserted before it, whether it stays, and its new role if it gets one. A last entry holds what is inserted at the end."""
    out, state, before, i = [], start, [], 0
    for letter in audit:
        if letter == "I":
            state = NEXT[state]
            before.append(NAMES[state])
            continue
        if letter == "K":
            state = FOLLOWS[state][rows[i][0]]
        elif letter == "R":
            state = NEXT[state]
        out.append((before, letter != "D", NAMES[state] if letter == "R" else None))
        before, i = [], i + 1
    return [*out, (before, False, None)]


def _map(df: DataFrame, work: Callable[[dict], Iterator[dict]], schema: str) -> DataFrame:
    """The rows that ``work`` makes of each row, a hundred rows at a time."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                made = [out for row in batch.slice(at, 100).to_pylist() for out in work(row)]
                yield pa.RecordBatch.from_pylist(made, schema=target)

    return df.mapInArrow(run, schema)


def _split(codes: str) -> list[str]:
    return [codes[i:i + 2] for i in range(0, len(codes), 2)]


def _search_block(row: dict) -> Iterator[dict]:
    """The best edits of a whole conversation, or of a part for each pair of states it may begin and end in."""
    rows = _split(row["codes"])
    if row["parts"] == 1:
        cost, audit = cheapest_edits(rows)
        yield {"first_place": row["first_place"], "start": OPEN, "end": OPEN, "cost": cost, "audit": audit, "preference": 0}
        return
    for start in NEXT:
        found = [(audit, cost, end) for end in NEXT for cost, audit in [cheapest_edits(rows, start, {end: (0, "")}) or (0, None)] if audit is not None]
        for preference, (audit, cost, end) in enumerate(sorted(found)):
            yield {"first_place": row["first_place"], "start": start, "end": end, "cost": cost, "audit": audit, "preference": preference}


def _choose(row: dict) -> Iterator[dict]:
    """Of a long conversation's parts, the edits that fit together at the least cost, the alphabetically first if several do."""
    parts: dict[int, list[dict]] = {}
    for option in row["options"]:
        parts.setdefault(option["first_place"], []).append(option)
    order = sorted(parts)
    ahead: list[dict[int, float]] = [{} for _ in order] + [{state: cost for state, (cost, _) in CLOSING.items()}]
    total = lambda k, o: o["cost"] + ahead[k + 1].get(o["end"], float("inf"))
    for k in range(len(order) - 1, -1, -1):
        for o in parts[order[k]]:
            ahead[k][o["start"]] = min(total(k, o), ahead[k].get(o["start"], float("inf")))
    state = OPEN
    for k, place in enumerate(order):
        best = min((o for o in parts[place] if o["start"] == state and total(k, o) == ahead[k][state]), key=lambda o: o["preference"])
        state = best["end"]
        cost, letters = CLOSING[state] if k == len(order) - 1 else (0, "")
        yield {"first_place": place, "start": best["start"], "end": state, "closing_cost": cost, "closing": letters}


def _spell_out(row: dict) -> Iterator[dict]:
    """What happens at the place of each message."""
    edits = apply_edits(_split(row["codes"]), row["start"], row["audit"])
    for i, (before, stays, role) in enumerate(edits[:-1]):
        yield {"at": row["first_place"] + i, "before": before, "stays": stays, "new_role": role,
               "after": edits[-1][0] if i == len(edits) - 2 else []}


def _initial(role: Column) -> Column:
    return F.when(role.substr(1, 1).isin("s", "u", "a"), role.substr(1, 1)).otherwise("?")


def repair_conversations(messages: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         block_bits: int = BLOCK_BITS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Find the faults and the cheapest repair of every conversation; return a report, the edits and the repaired messages.

    The report has one row for each ``conv``: ``gaps`` (turn numbers missing
    between the first and last), ``blank``, ``duplicate`` and ``truncated``
    (messages by their first fault: nothing but white space, said before by the
    same role, no final ``.!?``), ``illegal`` (neighbours whose roles may not
    follow each other) and ``cost``. The edits (``conv``, ``place``, ``audit``)
    have one letter for each Keep, Rerole, Delete and Insert; those of a long
    conversation stand in several rows, to be read by ``place``. The messages
    (``conv``, ``place``, ``step``, ``role``, ``text``) are read by ``place`` and
    ``step``; inserted ones are empty.

    Messages go by turn, null turns first; those of one turn by role and text. A
    null role or text counts as one space, null keys form a conversation of their
    own, and repeated rows are duplicates. Other columns are ignored. An empty
    table gives empty results. Long conversations are cut into blocks of
    2 to the power of ``block_bits`` rows.
    """
    space = lambda c: F.coalesce(F.col(c), F.lit(" "))
    rows = messages.select(F.col(key).alias("conv"), F.col(turn).alias("turn"), space(role).alias("role"), space(text).alias("text"))
    # The written copy fixes the places: a repeated sort could deal rows to other tasks.
    placed = materialize(rows.orderBy(F.asc_nulls_first("conv"), F.asc_nulls_first("turn"), "role", "text")
                         .withColumn("place", F.monotonically_increasing_id()), "messages")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    said = F.md5(F.concat_ws(":", F.length("role"), "role", "text"))
    narrow = placed.select("conv", "turn", "place", said.alias("said"), _initial(F.col("role")).alias("initial"), last.alias("last"))
    repeated = (narrow.groupBy("conv", "said").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
                .select(F.col("conv").alias("r_conv"), F.col("said").alias("r_said"), "first"))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("place") > F.col("first"), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    judged = (narrow.join(repeated, F.col("conv").eqNullSafe(F.col("r_conv")) & (F.col("said") == F.col("r_said")), "left")
              .select("conv", "turn", "place", "initial", fault.alias("fault")))
    code = F.concat("initial", F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNotNull(), "d").otherwise("-"))
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    blocks = judged.groupBy("conv", F.shiftright("place", block_bits).alias("block")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", code.alias("code")))), lambda r: r.code), "").alias("codes"),
        F.min("place").alias("first_place"), count("blank"), count("duplicate"), count("truncated"))
    order = Window.partitionBy("conv").orderBy("first_place")
    blocks = materialize(blocks.withColumn("parts", F.count("*").over(Window.partitionBy("conv")))
                         .withColumn("ahead", F.coalesce(F.lag(F.substring("codes", -2, 1)).over(order), F.lit(""))), "blocks")

    options = materialize(_map(blocks.select("first_place", "codes", "parts"), _search_block,
                               "first_place long, start int, end int, cost long, audit string, preference int"), "options")
    several = blocks.where("parts > 1").select("conv", "first_place")
    choices = several.join(options.drop("audit"), "first_place").groupBy("conv").agg(
        F.collect_list(F.struct("first_place", "start", "end", "cost", "preference")).alias("options"))
    chosen = _map(choices.select("options"), _choose, "first_place long, start int, end int, closing_cost long, closing string")
    single = blocks.where("parts = 1").select("first_place", F.lit(OPEN).alias("start"), F.lit(OPEN).alias("end"),
                                              F.lit(0).cast("long").alias("closing_cost"), F.lit("").alias("closing"))
    edits = materialize(blocks.join(single.unionByName(chosen).join(options, ["first_place", "start", "end"]), "first_place").select(
        "conv", "first_place", "start", "codes", "ahead", "blank", "duplicate", "truncated", (F.col("cost") + F.col("closing_cost")).alias("cost"),
        F.concat("audit", "closing").alias("audit")), "edits")

    initials = F.concat("ahead", F.regexp_replace("codes", "(.).", "$1"))
    pairs = F.length(initials) - 1
    illegal = pairs - F.regexp_count(initials, F.lit("(?<=s)u|(?<=u)a|(?<=a)u"))
    sums = edits.groupBy("conv").agg(*[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
                                     F.sum(illegal).cast("long").alias("illegal"), F.sum("cost").alias("cost"))
    turns = placed.groupBy("conv").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = (turns.withColumnRenamed("conv", "t_conv").join(sums, F.col("t_conv").eqNullSafe(F.col("conv")))
              .select("conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"))

    steps = _map(edits.select("first_place", "codes", "start", "audit"), _spell_out,
                 "at long, before array<string>, stays boolean, new_role string, after array<string>")
    added = lambda roles: F.transform(roles, lambda r: F.struct(r.alias("role"), F.lit("").alias("text")))
    own = F.struct(F.coalesce("new_role", "role").alias("role"), F.col("text").alias("text"))
    kept = F.filter(F.array(own), lambda _: F.col("stays"))
    repaired = (placed.join(steps, F.col("place") == F.col("at"))
                .select("conv", "place", F.posexplode(F.concat(added("before"), kept, added("after"))).alias("step", "message"))
                .select("conv", "place", "step", "message.role", "message.text"))
    return report, edits.select("conv", F.col("first_place").alias("place"), "audit"), repaired
