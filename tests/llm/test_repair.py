import heapq
import random
import re
from collections import defaultdict
from hashlib import sha256

from dockledger.llm.repair import KINDS, CostTable, plan_repairs, repair_digests, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string"


def cheapest(turns):
    """Cost, signs and turns of the best edits, by search over all edits of made-up turns (role, text, fault)."""
    todo, done = [(0, "", 0, "", ())], set()
    while todo:
        cost, signs, i, roles, out = heapq.heappop(todo)
        if (i, roles[-1:]) in done:
            continue
        done.add((i, roles[-1:]))
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, signs, list(out)
        for role in ("user", "assistant"):
            options = [(5, "I", i, role, "")]
            if i < len(turns) and turns[i][2] not in ("blank", "duplicate"):
                options.append((1 + 5 * (turns[i][2] == "truncated"), "R", i + 1, role, turns[i][1]))
            for more, sign, j, name, text in options:
                heapq.heappush(todo, (cost + more, signs + sign, j, roles + name[0], (*out, (name, text))))
        if i < len(turns):
            role, text, fault = turns[i]
            heapq.heappush(todo, (cost + 2, signs + "D", i + 1, roles, out))
            if fault in (None, "truncated") and role:
                heapq.heappush(todo, (cost + 5 * (fault == "truncated"), signs + "K", i + 1, roles + role[0], (*out, (role, text))))
        todo = [t for t in todo if re.fullmatch("(s?(ua)*u?)?", t[3])]
        heapq.heapify(todo)


def plain_repair(rows):
    rows = sorted(((t is not None, t or 0), r or "", x or "") for _, t, r, x in rows)
    known, turns = set(), []
    for _, role, text in rows:
        end = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in known else None if end[0] in ".!?" else "truncated"
        known.add((role, text))
        turns.append((role, text, fault))
    numbers = [t for (given, t), _, _ in rows if given]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, signs, out = cheapest(turns)
    return (gaps, *faults, illegal, cost, signs), out


def made_up_turns(seed=3, conversations=150):
    """Made-up conversations with every kind of fault."""
    pick = random.Random(seed)
    rows = []
    for conv in range(conversations):
        for turn in range(pick.choice([1, 2, 5, 8, 13])):
            role = pick.choice(["user", "assistant"] * 4 + ["system", "tool", None, "", "ursa"])
            text = pick.choice(["Yes.", "No!", "Why?\n", "and then", "", " \t", None, "é。", f"Answer {turn}.", f"Answer {turn}."])
            rows.append((conv, pick.choice([turn, turn, turn, turn + 3, None]), role, text))
    return rows + [(None, 0, "user", "x."), (None, 1, "assistant", "y.")]


def test_repairs_equal_a_search_over_all_edits(spark):
    rows = made_up_turns()
    by_conv = defaultdict(list)
    for row in rows:
        by_conv[row[0]].append(row)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    plans = plan_repairs(turns, spark.createDataFrame([(i,) for i in (*by_conv, 999)], "conv_id long"))
    got = {r.conv_id: r for r in repair_digests(turns, plans).collect()}
    repaired = defaultdict(list)
    for r in sorted(repair_turns(turns, plans).collect(), key=lambda r: r.turn):
        repaired[r.conv_id].append((r.role, r.text))
    for conv, own in by_conv.items():
        plan, out = plain_repair(own)
        assert tuple(got[conv])[1:8] == plan, (conv, own)
        assert repaired[conv] == out
        assert got[conv].repaired_sha256 == sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
    assert tuple(got[999]) == (999, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest()) and len(got) == len(by_conv) + 1


def test_empty_tables_and_further_columns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.", "x", 1)], SCHEMA + ", listed string, cost int")
    assert [tuple(r) for r in plan_repairs(turns).collect()] == [(1, 0, 0, 0, 0, 0, 2, "D")]
    assert repair_digests(turns.limit(0), plan_repairs(turns.limit(0))).collect() == []


def test_long_conversations_are_read_in_blocks():
    table = CostTable()
    assert len(table.costs) < 256
    kinds = bytes([KINDS.index(("u", False)), KINDS.index(("a", False))] * 50_001)
    assert table.repair(kinds) == (0, "K" * len(kinds))
    assert table.repair(kinds + kinds[:1]) == (2, "K" * len(kinds) + "D")
