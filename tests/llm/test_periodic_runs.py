"""Periodic runs against every period at every place, and by hand."""

import random

import numpy as np

from ledgerline.llm import periodic_runs


def brute_force(words):
    """Compare all words at all distances, and leave out periods that a smaller one divides into."""
    n, out = len(words), []
    for q in range(1, n // 3 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            smaller = any(all(words[x] == words[x + d] for x in range(i, i + length - d)) for d in range(1, q))
            if j > i and length >= max(24, 3 * q) and not smaller:
                out.append((i, length, q))
            i = max(j, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_runs_match_brute_force():
    rng = random.Random(3)
    found = 0
    for trial in range(400):
        letters = rng.choice([1, 2, 3, 50])
        words = [rng.randrange(letters) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            block = [rng.randrange(letters) for _ in range(rng.randint(1, 40))]
            words += (block * rng.randint(2, 9))[: rng.randint(1, 200)] + [rng.randrange(letters) for _ in range(rng.randrange(5))]
        got = periodic_runs.find_runs(np.array(words, np.int64))
        assert got == brute_force(words), (trial, words)
        found += len(got)
    assert found > 300


def test_nested_runs_and_long_texts():
    # Ten equal words, then one other, over and over: each stretch of ten is too short to be a run by itself.
    words = np.array(([1] * 10 + [2]) * 5, np.int64)
    assert periodic_runs.find_runs(words) == [(0, 55, 11)]
    # Each stretch of 30 equal words is a run within the longer one.
    words = np.array(([1] * 30 + [2]) * 4, np.int64)
    assert periodic_runs.find_runs(words) == sorted([(0, 124, 31)] + [(31 * k, 30, 1) for k in range(4)], key=lambda r: (r[0], r[2]))
    assert periodic_runs.find_runs(np.zeros(500_000, np.int64)) == [(0, 500_000, 1)]
    assert periodic_runs.find_runs(np.arange(500_000)) == []


def test_one_round_stays(documents, odd):
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(documents([
        (1, "so " + "buy now! " * 20 + "end", "a"), (2, "buy now! " * 11 + "buy", "a"), (3, "Buy buy " * 12, "a"),
    ])).collect()}
    assert (rows[1].n_words, [tuple(r) for r in rows[1].runs], rows[1].text) == (42, [(1, 40, 2)], "so buy now! end")
    assert rows[2].runs == [] and rows[2].text == ("buy now! " * 11 + "buy")  # 23 words are one too few
    assert rows[3].text == "Buy buy"
    rows = periodic_runs.collapse_runs(odd).collect()
    assert len(rows) == odd.count()
    assert {(r.n_words, r.text) for r in rows if r.doc_id in (1, 2, 3)} == {(0, "")}
    assert periodic_runs.collapse_runs(documents([])).count() == 0
