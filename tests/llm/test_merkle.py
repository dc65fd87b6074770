"""The dataset manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ledgerline.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """Root, and for each leaf the hashes before and after it on every level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = nodes[place // 8 * 8 : place // 8 * 8 + 8]
            ways[leaf].append((run[: place % 8], run[place % 8 + 1 :]))
        at = [place // 8 for place in at]
        nodes = [sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], ways


def expected(rows, found):
    """(id, leaf, subroot, root, proof, folded root) of rows (id, group, hash)."""
    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, r[2])) for g in groups]
    trees = [tree([r[2] for r in m]) for m in members]
    root, above = tree([t[0] for t in trees])
    out = []
    for m, (subroot, ways), top in zip(members, trees, above):
        for row, way in zip(m, ways):
            folded = found(row)
            for before, after in way + top:
                folded = sha(*before, folded, *after)
            out.append((row[0], row[2], subroot, root, "".join(h for b, a in way + top for h in b + a), folded))
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 8}, {"en": 9}, {None: 1, "en": 65, "de": 8}, {"é": 3, "z": 70, None: 513, "Z": 1}, {f"g{k}": k % 3 + 1 for k in range(20)},
])
def test_manifest_matches_plain_python(spark, sizes):
    rows = [(i * 7919 % 10_007, g, sha(str(i), str(g))) for g, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, h string")
    tampered = F.when(F.col("doc_id") % 3 == 0, F.sha2("h", 256)).otherwise(F.col("h"))
    got = merkle.verify_rows(*merkle.build_manifest(docs, F.col("h"), tampered)).collect()
    want = expected(rows, lambda r: sha(r[2]) if r[0] % 3 == 0 else r[2])
    assert sorted([tuple(r)[:6] for r in got], key=str) == want
    assert all(r.verified == (r.doc_id % 3 != 0) for r in got)


def test_odd_and_empty_tables(odd, documents):
    leaf = merkle.row_hash("doc_id", "source", "text")
    got = merkle.verify_rows(*merkle.build_manifest(odd, leaf, id_col="doc_id", group_col="source")).collect()
    assert len(got) == odd.count() and all(r.verified for r in got)
    want = expected([(r.doc_id, r.source, r.h) for r in odd.select("doc_id", "source", leaf.alias("h")).collect()], lambda r: r[2])
    assert sorted([tuple(r)[:6] for r in got], key=str) == want
    assert merkle.verify_rows(*merkle.build_manifest(documents([]), leaf)).count() == 0


def test_row_hash_tells_null_from_text(spark):
    row = spark.createDataFrame([(12, None, "-", "é")], "a int, b string, c string, d string").select(merkle.row_hash("a", "b", "c", "d")).first()
    assert row[0] == sha("2:12", "-", "1:-", "2:é")
