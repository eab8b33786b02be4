"""Conversation repair and the tree of shared openings against plain restatements. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from roomsweep.llm import conversation_repair, ordered_digest, prefix_trie

WHITE_SPACE = " \t\n\x0b\f\r"
ROLES = ["user", "assistant", "system", "tool", "", None]
TEXTS = ["Hello.", "Hello", "What now?", "No!  \n", " \t", "", None, "ok ." + " " * 5000, "long " * 20000 + "end."]


def made_up(seed, conversations, turns, roles=ROLES, texts=TEXTS):
    rng = random.Random(seed)
    rows = []
    for c in range(conversations):
        for t in range(rng.randrange(turns)):
            turn = None if rng.random() < .05 else t if rng.random() < .9 else t + 3
            row = (c, turn, rng.choice(roles), rng.choice(texts), "extra")
            rows += [row] * (1 + (rng.random() < .1))
    rng.shuffle(rows)
    return rows


def table(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string").repartition(3)


def in_order(rows, missing, tie=None):
    conversations = defaultdict(list)
    for c, turn, role, text, _ in rows:
        conversations[c].append((turn is not None, turn or 0, missing if role is None else role, missing if text is None else text))
    return {c: sorted(turns, key=tie) for c, turns in conversations.items()}


def by_digest(turn):
    """Turns of one number and role follow each other by a digest."""
    return *turn[:3], hashlib.md5(f"{len(turn[2])}:{turn[2]}{turn[3]}".encode()).hexdigest()


def cheapest(turns):
    """Least (cost, audit) over all edit sequences, by (role initial, must go, cut short) of each turn."""
    due, never = {0: 2, 1: 2, 2: 3, 3: 2}, (10 ** 9, "")
    after = [(0, ""), never, never, (0, "")]
    for turn in [None, *reversed(turns)]:
        here = after if turn is None else []
        for state in range(4) if turn else ():
            initial, must_go, cut = turn
            ways = [(after[state][0] + 3, "D" + after[state][1])]
            if not must_go:
                to = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}.get((initial, state))
                ways += [(after[t][0] + cut + price, letter + after[t][1]) for t, price, letter in ((to, 0, "K"), (due[state], 2, "R")) if t]
            here.append(min(ways))
        for _ in range(3):
            here = [min(h, (here[due[s]][0] + 2, "I" + here[due[s]][1])) for s, h in enumerate(here)]
        after = here
    return after[0]


def repaired_by_hand(turns):
    seen, faults = set(), []
    for _, _, role, text in turns:
        text_end = text.strip(WHITE_SPACE)[-1:]
        faults.append("blank" if not text_end else "duplicate" if (role, text) in seen else "truncated" if text_end not in ".!?" else "")
        seen.add((role, text))
    numbers = [t[1] for t in turns if t[0]]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = cheapest([(t[2][:1], f in ("blank", "duplicate"), f == "truncated") for t, f in zip(turns, faults)])
    left, source = [], iter(turns)
    for edit in audit:
        turn = None if edit == "I" else next(source)
        if edit != "D":
            due = "assistant" if left and left[-1][0][:1] == "u" else "user"
            left.append((turn[2] if edit == "K" else due, "" if edit == "I" else turn[3]))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit), left


def test_repairs(spark):
    rows = made_up(1, 150, 9) + made_up(2, 40, 9, ["user", "assistant"]) + [(999, t, ROLES[t % 7 % 3], f"turn {t}." * (t % 5), "") for t in range(700)]
    turns = table(spark, rows)
    plan = conversation_repair.plan_repairs(turns)
    wanted = {c: repaired_by_hand(t) for c, t in in_order(rows, " ").items()}
    got = {r["conv_id"]: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")) for r in plan.collect()}
    assert got == {c: w[0] for c, w in wanted.items()}
    left = defaultdict(list)
    for r in sorted(conversation_repair.repaired_turns(turns, plan).collect()):
        assert r["turn"] == len(left[r["conv_id"]])
        left[r["conv_id"]].append((r["role"], r["text"]))
    assert left == {c: w[1] for c, w in wanted.items() if w[1]}


def test_no_conversations(spark):
    none = table(spark, [])
    plan = conversation_repair.plan_repairs(none)
    assert plan.count() == conversation_repair.repaired_turns(none, plan).count() == 0
    assert prefix_trie.prefix_trie(prefix_trie.conversation_paths(none)).count() == 0


@pytest.mark.parametrize("settings", [{}, {"CHUNK_ROWS": 8, "LAST_ROUND": 40}], ids=["one chunk", "many rounds"])
def test_tree(spark, monkeypatch, settings):
    for name, value in settings.items():
        monkeypatch.setattr(prefix_trie, name, value)
    rows = made_up(3, 600, 5, ["user", None], ["a", "bc", None]) + [(c, t, "user", "same", "") for c in range(1000, 1400) for t in range(3)]
    rows += [(c, t, "user", "x" * t, "") for c in (2000, 2001) for t in range(300)]
    given = in_order(rows, "", by_digest)
    ids = sorted(given) + [5000, 5001]  # the last two have no turns
    members = defaultdict(list)
    for c in ids:
        path = tuple(t[2:] for t in given.get(c, []))
        for depth in range(len(path) + 1):
            members[path[:depth]].append((c, len(path)))
    children, leaves, saved = defaultdict(int), {}, defaultdict(int)
    wanted = []
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = leaves.get(path, 0) or 1
        here = [c for c, _ in members[path]]
        if path:
            saved[path] += (len(here) - 1) * len(path[-1][1])
            children[path[:-1]] += 1
            leaves[path[:-1]] = leaves.get(path[:-1], 0) + leaves[path]
            saved[path[:-1]] += saved[path]
        parent = min(members[path[:-1]])[0] if path else None
        end = min((c for c, n in members[path] if n == len(path)), default=None)
        wanted.append((min(here), len(path), parent, len(here), children[path], leaves[path], saved[path], end))
    paths = prefix_trie.conversation_paths(table(spark, rows), spark.createDataFrame([(c,) for c in ids], "conv_id long"))
    assert sorted(map(tuple, prefix_trie.prefix_trie(paths).collect()), key=repr) == sorted(wanted, key=repr)


def test_digest_of_ordered_parts(spark):
    rows = [(k, n, None if n % 7 == 3 else f"part é {n}") for k in (1, 2, 5) for n in range(k * 9000)]
    df = spark.createDataFrame(random.Random(4).sample(rows, len(rows)), "k long, n long, part string")
    wanted = {(k, hashlib.sha256("\n".join(p or "" for j, _, p in rows if j == k).encode()).hexdigest()) for k in (1, 2, 5)}
    assert set(map(tuple, ordered_digest.ordered_digest(df, "k", ["n"], "part", "\n").collect())) == wanted
