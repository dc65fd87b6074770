import random
import re

from ledgerline.llm import near_duplicates
from ledgerline.llm.components import connected_components
from ledgerline.llm.near_duplicates import near_duplicate_groups
from tests.conftest import data_dir
from tests.llm.conftest import prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    """Smallest linked id of every document, comparing all pairs that share a shingle."""
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    for i, s in sets.items():
        for j in {j for x in s for j in holders[x] if j < i}:
            shared = len(s & sets[j])
            if 100 * shared >= 75 * len(s | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i), find(i) == i) for i, s in sets.items()}


def results(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_sample_documents_match_brute_force(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    assert results(near_duplicate_groups(docs)) == brute_force([(r.doc_id, r.text) for r in docs.collect()])


def test_drifting_copies_match_brute_force(documents):
    # Each copy changes words of the one before it, so the first and last are no longer similar but a chain joins them.
    rng = random.Random(3)
    words = prose(1, 200).split()
    rows = []
    for i in range(120):
        rows.append((i, " ".join(words), "a"))
        base = words if i % 3 else prose(1, 200).split()
        words = list(base)
        for _ in range(rng.choice([1, 2, 6, 12])):
            words[rng.randrange(len(words))] = f"new{i}"
    assert results(near_duplicate_groups(documents(rows))) == brute_force([r[:2] for r in rows])


def test_odd_rows(odd, documents):
    rows = [(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(odd).collect()]
    assert len(rows) == 10
    by_id = {r[0]: r[1:] for r in rows}
    assert by_id[1] == (0, 1, True) and by_id[2] == (0, 2, True) and by_id[3] == (0, 3, True)
    assert by_id[4] == (76, 4, True) and by_id[7] == (76, 4, False)
    assert by_id[8] == (1, 8, True)
    assert near_duplicate_groups(documents([])).count() == 0


def test_a_copy_without_id_leaves_its_group_together(documents):
    text = prose(1, 200)
    near = text.replace(text.split()[100], "changed", 1)
    rows = [(None, text, "a"), (5, text, "a"), (3, text, "a"), (9, near, "a"), (8, prose(2, 80), "a"), (None, near, "a")]
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(documents(rows)).collect()}
    assert got == {(None, 3, False), (5, 3, False), (3, 3, True), (9, 3, False), (8, 8, True)}


def test_links_are_followed_once(documents, monkeypatch):
    text = prose(1, 200)
    rows = [(i, text.replace(text.split()[20 * i], "changed", 1), "a") for i in range(1, 5)]
    followed = []

    def counted(links):
        followed.append(links.count())
        return connected_components(links)

    monkeypatch.setattr(near_duplicates, "connected_components", counted)
    assert results(near_duplicate_groups(documents(rows))) == brute_force([r[:2] for r in rows])
    assert followed[0] > 0 and followed[1:] == [0]


def test_components_of_chains_stars_and_loops(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (None, 3), (301, 300), (300, 301)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert roots == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)} | {300: 300, 301: 300}
