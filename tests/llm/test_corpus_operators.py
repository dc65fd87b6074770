"""Mixing, sharding, line and passage removal, license notices and the pipeline."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from ledgerline.llm import license_scan, mixing, queries
from ledgerline.llm.line_templates import drop_recurring_lines
from ledgerline.llm.repeated_spans import remove_repeated_spans, sentences
from ledgerline.llm.sharding import assign_shards, write_shards
from tests.conftest import data_dir
from tests.llm.conftest import VOCABULARY, prose


def fair_targets(sizes, weights=(5, 2, 1), most=3):
    """Share the total by weight again and again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        free = sum(weight[s] for s in order if s not in capped)
        target = {s: most * sizes[s] if s in capped else rest * weight[s] / free for s in order}
        over = {s for s in order if target[s] > most * sizes[s]}
        if not over:
            return target
        capped |= over


def test_mix_meets_its_targets(documents, monkeypatch):
    monkeypatch.setattr(mixing, "GROUP_ROWS", 50)
    rows = [(i, prose(i, 5 + i % 90), source) for i, source in enumerate(["a"] * 400 + ["b"] * 150 + ["Z"] * 9 + [None] * 40 + ["é"] * 3)]
    sized = queries.sized_documents(documents(rows))
    got = mixing.mix_sources(sized).collect()
    have, taken = Counter(), Counter()
    for r in got:
        have[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 3
    want = fair_targets(have)
    for r in got:
        assert r.source_size == have[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 95 for s in have)
    again = mixing.mix_sources(sized.repartition(5)).collect()
    assert sorted((r.doc_id, r.copies) for r in again) == sorted((r.doc_id, r.copies) for r in got)


def test_mix_of_odd_rows(odd, documents):
    assert mixing.mix_sources(queries.sized_documents(odd)).count() == 10
    assert mixing.mix_sources(queries.sized_documents(documents([]))).count() == 0
    assert mixing.mix_sources(queries.sized_documents(documents([(1, None, "a")]))).collect()[0].copies == 0


def test_shards_are_equal_and_share_the_mixture(spark, odd, documents, scratch_dir):
    rows = [(i, str(i), "hot" if i % 3 else f"s{i % 7}") for i in range(1003)]
    dealt = assign_shards(documents(rows))
    slots, sources = defaultdict(list), defaultdict(Counter)
    for r in dealt.collect():
        slots[r.shard].append(r.slot)
        sources[r.shard][r.row.source] += 1
    assert sorted(map(len, slots.values())) == [125] * 5 + [126] * 3
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for source in {r[2] for r in rows}:
        counts = [sources[k][source] for k in range(8)]
        assert max(counts) - min(counts) <= 2
    assert sorted(r.slot for r in assign_shards(odd, 3).collect()) == [0, 0, 0, 1, 1, 1, 2, 2, 2, 3]
    assert assign_shards(documents([])).count() == 0
    write_shards(dealt, f"{scratch_dir}/shards")
    assert spark.read.parquet(f"{scratch_dir}/shards").count() == 1003


def test_small_sources_spread_over_all_shards(documents):
    rows = [(i, str(i), f"site{i}" if i < 400 else "large") for i in range(800)]
    large = Counter(r.shard for r in assign_shards(documents(rows)).collect() if r.row.source == "large")
    assert sum(large.values()) == 400
    assert all(25 <= large[shard] <= 75 for shard in range(8))


def test_sharding_many_slices_gives_the_same_order(documents, monkeypatch):
    from ledgerline.llm import sharding

    docs = documents([(i, str(i), f"s{i % 3}") for i in range(500)])
    one = sorted((r.row.doc_id, r.shard, r.slot) for r in assign_shards(docs).collect())
    monkeypatch.setattr(sharding, "SLICE_ROWS", 20)
    assert sorted((r.row.doc_id, r.shard, r.slot) for r in assign_shards(docs).collect()) == one


def test_shard_query_states_size_and_checksum(spark):
    root = data_dir("sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    for r in queries.training_shards(spark, root).collect():
        raw = texts[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))


def test_recurring_lines_and_templates_go(documents, odd):
    rows = [
        (i, f"{prose(i, 30)}\nShare this page with friends\nPosted by user{'abcdefghijklmnop'[i]} on day {i} in News today\n\n{prose(i + 50, 30)}", "a")
        for i in range(16)
    ]
    got = {r.doc_id: r for r in drop_recurring_lines(documents(rows)).collect()}
    assert got[0].text == rows[0][1] and got[0].n_dropped == 0
    for i in range(1, 16):
        assert got[i].text == f"{prose(i, 30)}\n\n{prose(i + 50, 30)}"
        assert got[i].n_dropped == 2
    few = {r.doc_id: r.text for r in drop_recurring_lines(documents(rows[:9])).collect()}
    assert few == {i: t for i, t, _ in rows[:9]}
    same = sorted(((r.doc_id or 0), r.text or "") for r in drop_recurring_lines(odd).collect())
    assert same == sorted(((r.doc_id or 0), r.text or "") for r in odd.collect())
    assert drop_recurring_lines(documents([])).count() == 0


def test_short_lines_match_only_as_a_whole(documents):
    rows = [(i, f"* Add {word}\nx = {word} ;\nx = {word}", "a") for i, word in enumerate(VOCABULARY[:30])]
    assert {r.n_dropped for r in drop_recurring_lines(documents(rows)).collect()} == {0}


def test_templates_that_start_alike_are_told_apart(documents):
    def line(i):
        word, others = VOCABULARY[i], prose(i, 5).replace("\n", " ").lower()
        return (f"Read more about {word} on our site", f"Read more stories from {word} this week", f"Read more {others}")[min(i % 5, 2)]

    docs = documents([(i, f"{prose(i, 30)}\n{line(i)}", "a") for i in range(80)])
    got = {r.doc_id: r.n_dropped for r in drop_recurring_lines(docs).collect()}
    assert got == {i: int(i % 5 < 2 and i > 1) for i in range(80)}


def test_a_template_repeated_inside_one_document_stays(documents):
    items = "\n".join(f"pack the {word} crate before the evening train leaves" for word in VOCABULARY[:20])
    docs = documents([(1, items, "a"), (2, f"pack the {VOCABULARY[30]} crate before the evening train leaves", "a")])
    assert {r.n_dropped for r in drop_recurring_lines(docs).collect()} == {0}


def test_repeated_passages_stay_once(documents, odd):
    passage = "Ab cd ef gh ij kl mn op qr st uv wx yz. " * 1 + prose(900, 55).replace("\n", " ")
    alone = " ".join(f"w{i}" for i in range(60)) + "."
    rows = [(i, f"{prose(i, 40)}\n{passage if i % 2 else alone}\n{prose(i + 100, 40)}", "a") for i in range(12)]
    got = {r.doc_id: r for r in remove_repeated_spans(documents(rows)).collect()}
    assert got[0].text == rows[0][1] and got[1].text == rows[1][1]
    for i in range(2, 12):
        assert got[i].text == f"{prose(i, 40)}\n{prose(i + 100, 40)}"
        assert got[i].first_docs == [i % 2]
    assert "".join(sentences(rows[0][1])) == rows[0][1]
    texts = {r.doc_id: r.text for r in remove_repeated_spans(odd).collect()}
    assert texts[1] is None and texts[2] == "" and texts[7] == "" and texts[4] == prose(4, 80)
    assert remove_repeated_spans(documents([])).count() == 0


def test_passages_cut_inside_sentences_are_found(documents):
    source = prose(5, 9000).replace("\n", " ").split()
    passages = [" ".join(source[i * 83 : i * 83 + 51]) for i in range(100)]
    rows = [(k * 100 + i, f"{prose(k * 100 + i + 7, 60)[:-1]} {p} {prose(k * 100 + i + 900, 60)}", "a") for i, p in enumerate(passages) for k in (0, 1)]
    clean = [(1000 + i, prose(i + 5000, 150), "a") for i in range(50)]
    got = {r.doc_id: r for r in remove_repeated_spans(documents(rows + clean)).collect()}
    assert all(got[i].n_removed == 0 for i in [*range(100), *range(1000, 1050)])
    found = [i for i in range(100) if got[100 + i].n_removed]
    assert len(found) >= 90
    assert all(got[100 + i].first_docs == [i] for i in found)


def test_license_notices_are_found_wherever_they_stand(documents, odd):
    notices = [(name, text) for name, texts in license_scan.NOTICES.items() for text in texts]
    rows = [(k * 1000 + n, f"{prose(n, at)} {text.upper()} {prose(n + 1, 50)}", "a")
            for k, at in enumerate((1, 13, 64, 301)) for n, (_, text) in enumerate(notices)]
    clean = [(10_000 + i, prose(i, 200) + " The license of the public software version.", "a") for i in range(20)]
    got = {(r.doc_id, r.license) for r in license_scan.scan_licenses(documents(rows + clean)).collect()}
    assert {(i, notices[i % 1000][0]) for i, _, _ in rows} <= got
    assert not any(i >= 10_000 for i, _ in got)
    assert license_scan.scan_licenses(odd).count() == 0


def test_related_licenses_are_told_apart(documents):
    header = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by "
              "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    creative = "This work is licensed under a Creative Commons {} International License."
    texts = {
        "GPL-2.0": header.format("General Public License", 2), "GPL-3.0": header.format("General Public License", 3),
        "LGPL-2.1": header.format("Lesser General Public License", 2.1), "AGPL-3.0": header.format("Affero General Public License", 3),
        "CC-BY-4.0": creative.format("Attribution 4.0"), "CC-BY-SA-4.0": creative.format("Attribution-ShareAlike 4.0"),
        "CC-BY-NC-4.0": creative.format("Attribution-NonCommercial 4.0"), "ISC": "SPDX-License-Identifier: ISC",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    }
    rows = [(i, f"{prose(i, 90)} {text} {prose(i + 50, 90)}", "a") for i, text in enumerate(texts.values())]
    got = {(r.doc_id, r.license) for r in license_scan.scan_licenses(documents(rows)).collect()}
    assert got == set(enumerate(texts))


def test_license_scan_finds_every_sample_line(spark):
    root = data_dir("sf0.01")
    lines = {text: name for name, texts in license_scan.NOTICES.items() for text in texts}
    want = {(r.doc_id, name) for r in spark.read.parquet(f"{root}/documents.parquet").collect() for text, name in lines.items() if text in (r.text or "")}
    assert want and want <= {(r.doc_id, r.license) for r in queries.license_notices(spark, root).collect()}


def test_pipeline_keeps_clean_documents(spark, odd, documents):
    root = data_dir("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).schema == docs.schema, name
        assert stage(spark, odd, root).columns == odd.columns, name
        assert stage(spark, documents([]), root).count() == 0, name
    done = corpus_pipeline.run(spark, root)
    assert done.count() > 0 and done.filter("not exact").count() == 0


def test_pipeline_decides_rows_that_share_an_id_one_by_one(spark, documents):
    stages = dict(corpus_pipeline.STAGES)
    good, other = prose(1, 120), prose(2, 120)

    def after(stage, rows):
        return sorted(((r.doc_id, r.text) for r in stages[stage](spark, documents(rows), "").collect()), key=str)

    assert after("quality rules", [(1, good, "a"), (1, "too short", "a"), (2, other, "a")]) == [(1, good), (2, other)]
    repeated = [(1, good, "a"), (1, good, "a"), (2, good, "a"), (None, good, "a"), (2, other, "a")]
    assert after("near-duplicate removal", repeated) == [(1, good), (2, other)]
    # One source keeps its size: every row is taken once, also those that are repeated or share an id.
    mixed = [(1, good, "a"), (1, good, "a"), (1, other, "a"), (None, good, "a")]
    assert after("source mix", mixed) == sorted([(i, t) for i, t, _ in mixed], key=str)


def test_recurring_lines_match_a_count_of_masked_lines(documents):
    """Made-up notices with one or two variable words, against counting each notice's documents by hand."""
    notices = [
        "please contact the {} office before the end of the month", "this story was first printed in the {} edition of our paper",
        "please contact the front desk or {} if you have lost your key {} today", "all rights to the picture of {} belong to their owner",
    ]
    rng = random.Random(5)
    rows, users = [], [[] for _ in notices]
    for i in range(240):
        which = min(int(rng.expovariate(1.2)), 3)  # the first notices are far more common
        users[which].append(i)
        words = rng.sample(VOCABULARY, 2)
        rows.append((i, f"{prose(i, 30)}\n{notices[which].format(*words)}\n{prose(i + 500, 30)}", "a"))
    rng.shuffle(rows)
    want = {i: 0 for i in range(240)} | {i: 1 for group in users if len(group) >= 10 for i in group[1:]}
    assert {r.doc_id: r.n_dropped for r in drop_recurring_lines(documents(rows)).collect()} == want


def test_long_lines_take_no_more_steps_than_short_ones(spark, documents):
    """Three hundred made-up lines of forty words, all different."""
    tracker = spark.sparkContext.statusTracker()
    jobs = []
    for words in (6, 40):
        rows = [(i, "a b " + " ".join(random.Random(i).choices(VOCABULARY[:12], k=words)), "a") for i in range(300)]
        spark.sparkContext.setJobGroup(f"lines of {words}", "")
        drop_recurring_lines(documents(rows)).collect()
        jobs.append(len(tracker.getJobIdsForGroup(f"lines of {words}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] <= jobs[0] + 3
