import itertools
import random
import re

from lattix.llm import conversations
from lattix.llm.conversations import Repairer, repair_conversations

ROLES = {"u": "user", "a": "assistant"}


def _faults(turns):
    seen, out = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\v\f\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _cheapest(turns):
    """The cheapest of all edits of a few turns: cost, initials, repaired turns."""
    added = [""] + ["u", "a", "ua", "au"]
    options = []
    for (role, text), fault in zip(turns, _faults(turns)):
        own = [(3, "D", None)]
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            own += [(extra, "K", (role, text))] + [(2 + extra, "R", (r, text)) for r in ROLES.values()]
        options.append([(c + 2 * len(a), "I" * len(a) + e, [(ROLES[x], "") for x in a] + ([t] if t else [])) for a in added for c, e, t in own])
    options.append([(2 * len(a), "I" * len(a), [(ROLES[x], "") for x in a]) for a in added])
    best = None
    for chosen in itertools.product(*options):
        kept = [t for _, _, ts in chosen for t in ts]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in kept)):
            made = (sum(c for c, _, _ in chosen), "".join(e for _, e, _ in chosen), kept)
            best = min(best or made, made)
    return best


def _repaired(frame):
    out = {}
    for r in sorted(frame.collect(), key=lambda r: r.step):
        cost, audit, kept = out.get(r.conv_id, (None, "", []))
        out[r.conv_id] = (r.cost, audit + r.edit, kept + ([(r.role, r.text)] if r.role is not None else []))
    return out


def test_cheapest_of_all_repairs(spark):
    # Turns made up for the test.
    random.seed(5)
    roles, texts = ["system", "user", "assistant", "tool"], ["Yes.", "No!", "and then", " \n"]
    made = {c: [(random.choice(roles), random.choice(texts)) for _ in range(random.randint(1, 3))] for c in range(150)}
    rows = [(c, n, *turn) for c, turns in made.items() for n, turn in enumerate(turns)]
    found = _repaired(repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")))
    assert found == {c: _cheapest(turns) for c, turns in made.items()}


def test_long_conversation_is_handed_on_in_parts(monkeypatch):
    # Turns made up for the test, with every seventh turn lost and some repeated.
    turns = [(n, ("user", "assistant")[n % 2], f"Turn {n}.", "duplicate" if n % 31 == 3 else None) for n in range(5000) if n % 7]

    def repair():
        repairer = Repairer()
        parts = [list(repairer.read((0,), *turn)) for turn in turns]
        return parts, [row for part in [*parts, repairer.finish()] for row in part]

    monkeypatch.setattr(conversations, "PENDING", 1 << 30)
    parts, whole = repair()
    assert not any(parts)
    monkeypatch.setattr(conversations, "PENDING", 10)
    parts, made = repair()
    assert made == whole and sum(map(bool, parts)) > 100
    assert re.fullmatch("(ua)+", "".join(row[3][0] for row in made if row[3]))


def test_odd_rows(spark):
    rows = [
        (None, 1, "user", "Hello.", 1),
        (None, None, "system", "First.", 1),
        (None, 2, "assistant", "Hi.", 1),
        (1, 1, None, None, 1),
        (2, 5, "user", "Same.", 1),
        (2, 5, "user", "Same.", 1),
        (2, 6, "", "No role.", 1),
    ]
    # Columns named like those worked with must not get in the way.
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, fault int")
    found = _repaired(repair_conversations(table))
    assert found[None] == (0, "KKK", [("system", "First."), ("user", "Hello."), ("assistant", "Hi.")])
    assert found[1] == (3, "D", [])
    assert found[2] == (5, "KDR", [("user", "Same."), ("assistant", "No role.")])
    assert repair_conversations(table.limit(0)).count() == 0
