"""Property tests on generated change feeds and line feeds, against plain-Python versions of the rules."""

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import changes as ch
from tidemark.operators import counts
from tidemark.operators import replica as rp
from tidemark.sources import schemas

KEYS = st.sampled_from(["r1", "r2", "R1", "r 1", "é", None])
FAMS = st.sampled_from(["cf", "m", "CF", None])
QUALS = st.sampled_from(["a", "b", "a ", None])
VALUES = st.sampled_from(["x", "y", "", "line\nbreak", None])
CELLS = st.lists(st.tuples(FAMS, QUALS, VALUES, st.sampled_from([1, 2, None])), max_size=3)


@st.composite
def feeds(draw):
    n = draw(st.integers(1, 25))
    msgs = []
    for seq in range(1, n + 1):
        op = draw(st.sampled_from(["update", "update", "update", "delete_row", "delete_family", "delete_column", "compare", "flush"]))
        cells = draw(st.one_of(st.none(), CELLS)) if op == "update" else None
        msgs.append((seq, op, draw(KEYS), draw(FAMS), draw(QUALS), cells))
    copies = draw(st.lists(st.sampled_from(msgs), max_size=4))
    rows = msgs + copies
    random.Random(draw(st.integers(0, 1000))).shuffle(rows)
    return rows


def python_apply(rows):
    msgs = {r[0]: r for r in rows}
    best, tomb = {}, {}
    for seq, op, key, fam, qual, cells in msgs.values():
        if op == "update" and key is not None and cells:
            for pos, (f, q, v, t) in enumerate(cells):
                if None in (f, q, v, t):
                    continue
                rank = (seq, t, pos, v)
                if (key, f, q) not in best or rank > best[(key, f, q)]:
                    best[(key, f, q)] = rank
        elif op == "delete_row" and key is not None:
            tomb[(key,)] = max(tomb.get((key,), 0), seq)
        elif op == "delete_family" and key is not None and fam is not None:
            tomb[(key, fam)] = max(tomb.get((key, fam), 0), seq)
        elif op == "delete_column" and None not in (key, fam, qual):
            tomb[(key, fam, qual)] = max(tomb.get((key, fam, qual), 0), seq)
    live = set()
    for (key, f, q), (seq, t, pos, v) in best.items():
        deleted = max(tomb.get((key,), 0), tomb.get((key, f), 0), tomb.get((key, f, q), 0))
        if seq > deleted:
            live.add((key, f, q, v, t, seq))
    return live


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feeds())
def test_apply_changes_matches_the_rules_in_any_order(spark, rows):
    ts = dt.datetime(2026, 6, 1)
    df = spark.createDataFrame([r + (ts,) for r in rows], schemas.CHANGES)
    got = {tuple(r) for r in rp.apply_changes(ch.writes(df), ch.tombstones(df)).collect()}
    assert got == python_apply(rows)


LINES = st.lists(st.tuples(st.integers(0, 60), st.sampled_from(["a", "a b", "b+b", "", "  ", "c\td", None])), min_size=1, max_size=30)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(LINES)
def test_running_totals_never_fall_and_end_at_twice_the_occurrences(spark, rows):
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([(base + dt.timedelta(seconds=s), line) for s, line in rows], schemas.LINES)
    seen = {}
    for r in counts.running_totals(df).orderBy("token", "tick").collect():
        assert r.running >= seen.get(r.token, 0)
        seen[r.token] = r.running
    occurrences = {}
    for _, line in rows:
        if line is None:
            continue
        stripped = line.rstrip(" \t+")
        toks = [""] if line == "" else ([] if stripped == "" else stripped.replace("+", " ").replace("\t", " ").split(" "))
        for t in toks:
            occurrences[t] = occurrences.get(t, 0) + 1
    assert seen == {t: 2 * n for t, n in occurrences.items()}


def python_tokens(line):
    delimiters = " \t\n\u000b\f\r+"
    if line == "":
        return [""]
    stripped = line.rstrip(delimiters)
    if stripped == "":
        return []
    out, cur = [], []
    for c in stripped:
        if c in delimiters:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(c)
    out.append("".join(cur))
    return out


# No-break space, line separator and next-line are not delimiters.
TEXT = st.text(alphabet=st.sampled_from(list("ab+ \t\n\r\u000b\f") + ["\u00a0", "\u2028", "\u0085", "é", "😀", "|"]), max_size=12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_tokenizer_matches_a_plain_splitter(spark, lines):
    from tidemark.functions.tokens import tokens

    df = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    got = {r.i: r.t for r in df.select("i", tokens("line").alias("t")).collect()}
    assert all(got[i] == python_tokens(line) for i, line in enumerate(lines))
