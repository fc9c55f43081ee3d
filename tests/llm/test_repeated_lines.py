"""Removal of shared lines, against a plain-Python version."""

import random
from collections import defaultdict

import pytest

from hourglass.llm import repeated_lines
from hourglass.llm.repeated_lines import without_repeated_lines

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expected(rows, min_chars, min_docs):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    holders = defaultdict(set)
    order = lambda doc_id: -(2**63) if doc_id is None else doc_id
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(order(doc_id))
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        gone = lambda k: len(k) >= min_chars and len(holders[k]) >= min_docs and max(holders[k]) != order(doc_id)
        kept = [line for line in lines if not gone(key(line))]
        yield doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)


def _rows():
    rng = random.Random(7)
    shared = [f"shared line number {k} that is long enough Ä ß 漢字 to be looked at" for k in range(40)]
    rows = [(5000, None), (5001, ""), (5002, "\n\n"), (5003, "a" * 200_000), (5004, "\n".join(shared * 50))]
    for doc_id in range(300):
        own = [f"only here {doc_id} {rng.random()} " + "x" * 30]
        for line in rng.sample(shared, rng.randrange(6)) + [shared[0]] * (doc_id % 3 == 0):
            own += [rng.choice(["  ", "", "\t\r"]) + rng.choice([line, line.translate(LOWER).replace("s", "S")]) + rng.choice([" ", "", "\r"]), "short"]
        rng.shuffle(own)
        rows.append((doc_id, "\n".join(own)))
    return rows + [(None, shared[1] + "\n" + shared[2]), (None, shared[1]), (7, "another text\n" + shared[3]), rows[-1], (-4, shared[0])]


@pytest.mark.parametrize("min_docs", [1, 5, 60])
def test_kept_lines_equal_the_rule(spark, min_docs):
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n_lines int, place string")
    got = sorted(map(str, map(tuple, without_repeated_lines(docs, min_docs=min_docs).collect())))
    want = sorted(map(str, _expected(rows, 40, min_docs)))
    assert got == want and sum(r[2] for r in _expected(rows, 40, min_docs)) > 100


def test_texts_meet_their_dropped_lines_the_same_way_at_every_size(spark):
    docs = spark.createDataFrame(_rows(), "doc_id long, text string")
    found = without_repeated_lines(docs)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    outer = [line for line in plan.splitlines() if "LeftOuter" in line]
    assert outer and all("SortMergeJoin" in line for line in outer)


def test_an_empty_table_gives_no_rows_and_no_table_is_left_behind(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("line_run_")]


def test_runs_hold_each_line_once_through_all_levels(spark):
    runs = repeated_lines.SortedRuns(spark)
    for k in range(10):
        batch = spark.range(k * 5, k * 5 + 10).selectExpr("id AS h1", "id AS h2", f"{100 - k}L AS id")
        runs.add(runs.unseen(batch))
        assert all(len(level) < repeated_lines.LEVEL_RUNS for level in runs.levels)
    held = {r["h1"]: r["id"] for r in runs.close().collect()}
    assert held == {h: 100 - max(0, -(-(h - 9) // 5)) for h in range(55)}
