"""Fingerprints, token ids, quality statistics and page texts against plain Python."""

import hashlib
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import byte_bpe, fingerprints, quality_rules
from ledgerline.llm.html_text import extract_text, main_text
from tests.conftest import data_dir
from tests.llm.conftest import prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_edits_follow_the_next_document(documents, odd):
    rows = [(i * 7 % 97, prose(i, 20 + i), "a") for i in range(97)]
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(documents(rows)).collect()}
    texts = dict(r[:2] for r in rows)
    for i, text in texts.items():
        following, half = texts[i - 1 if i else 96], len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[i].n_chars == len(text)
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    mean = lambda name: np.mean([r[name] for r in got.values()])
    assert mean("near_edited") > mean("near_next") + 0.1

    rows = fingerprints.compare_with_edits(odd).collect()
    assert len(rows) == 10
    assert len({r.fingerprint for r in rows if r.doc_id in (4, 7)}) == 1
    assert all(r.similar >= 3 for r in rows if r.doc_id in (1, 2, 3, 4, 7))
    assert fingerprints.compare_with_edits(documents([])).count() == 0


@pytest.mark.parametrize(("radius", "blocks"), [(3, 4), (2, 8), (6, 8), (0, 2)])
def test_radius_search_matches_brute_force(spark, radius, blocks):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2, (12, 128), dtype=np.uint8)
    prints = []
    for c in centres:
        for flips in range(9):
            bits = c.copy()
            bits[rng.choice(128, flips, replace=False)] ^= 1
            prints.append(np.packbits(bits).view(np.int64).tolist())
    table = spark.createDataFrame([(p,) for p in prints + prints[:5]] + [(None,)], "fingerprint array<long>")
    got = Counter((tuple(r[0]), tuple(r[1]), r[2]) for r in fingerprints.within_radius(table, table, radius, blocks).collect())
    distance = lambda a, b: sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(a, b, strict=True))
    want = Counter((tuple(a), tuple(b), d) for a in prints for b in prints if (d := distance(a, b)) <= radius)
    assert got == want


def test_token_ids_equal_the_whole_text_and_decode_exactly(odd, spark):
    coder = byte_bpe.encoding(byte_bpe.read_ranks())
    text = "It's 3 o'clock,  \n\n\t x y <|endoftext|> é😀 " + prose(1, 300) + " \n  "
    for size in (1, 2, 3, 7, 50):
        pieces = list(byte_bpe.pieces(text, size))
        assert "".join(pieces) == text
        assert [t for p in pieces for t in coder.encode_ordinary(p)] == coder.encode_ordinary(text)
    sample = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    docs = byte_bpe.decode_tokens(byte_bpe.encode_texts(sample.unionByName(odd.select("doc_id", "text"))))
    for r in docs.collect():
        assert np.frombuffer(r.tokens, "<u4").tolist() == coder.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def statistics(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_document_statistics_match_plain_python(odd, documents, spark):
    made = documents([(1, "a b c a b c a b", "a"), (2, "a a a a a", "a"), (3, "x\r\nx\n \nx |<>#", "b"), (4, "one two", "b")])
    sample = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("text")
    texts = sample.unionByName(odd.select("text")).unionByName(made.select("text"))
    for r in quality_rules.with_counts(texts).collect():
        assert tuple(r[c] for c in quality_rules.COUNTS) == statistics(r.text)


def test_hosts_are_judged_by_their_documents(documents, odd):
    good = [(i, prose(i, 90), "good") for i in range(60)]
    bad = [(100 + i, prose(i, 60) + " |" * 30, "bad") for i in range(60)]
    few = [(200, "too short", "few"), (201, prose(1, 90), None)]
    got = {r.doc_id: r for r in quality_rules.judge_documents(documents(good + bad + few)).collect()}
    assert all(got[i].kept for i in range(60)) and got[201].kept
    assert not any(got[100 + i].kept or got[100 + i].base_failed for i in range(60))
    assert got[200].base_failed and 0 < got[200].host_rate < 1
    assert quality_rules.judge_documents(odd).count() == 10
    assert quality_rules.judge_documents(documents([])).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy</div>%s
<div id="comments"><div><p>First!</p></div><p>Reader</p></div><aside>More</aside><form>Mail <input></form>
<footer>&copy; me</footer></body></html>"""


def test_article_text(spark):
    body = "<h1>A &amp; B</h1><p><b>One\n  two<br>three<br><p>x</p><div class='notice'>Cookies</div><p>&lt;end&gt;"
    want = "A & B\n\nOne two three\n\nx\n\n<end>"
    assert main_text(PAGE % f"<article>{body}</article>") == want
    assert main_text(PAGE % f"<div class='content'>{body}</div>") == want
    assert main_text((PAGE % f"<article>{body}</article>")[:-60]) == want
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("plain text") == "plain text"
    pages = spark.createDataFrame([(1, None, "old"), (1, PAGE % "<main><p>m</main>", None)], "page_id long, html string, text string")
    assert sorted(r.text for r in extract_text(pages).collect()) == ["", "m"]


@pytest.mark.parametrize("names", ["layout has-sidebar", "overflow-hidden", "with-comments", "sidebar", "notice"])
def test_wrappers_around_the_text_are_kept(names):
    assert main_text(f"<body><div class='{names}'><nav>Home</nav><article><p>One two</p></article></div></body>") == "One two"
    assert main_text(f"<body><p>Site</p><div class='{names}'><nav>Home</nav><p>One two</p></div></body>").endswith("One two")


def test_forms_and_unclosed_blocks_keep_the_text_around_them():
    assert main_text("<form><h1>Title</h1><p>One two</p></form>") == "Title\n\nOne two"
    assert main_text("<p class='notice'>Cookies<p>One two three<ul><li class='ad'>Buy<li>four</ul>") == "One two three\n\nfour"
    teasers = "<aside><article>More</article></aside><div class='site-footer'>Us</div><ol class='comment-list'><li><article>First!</article></ol>"
    assert main_text(f"<article>One two three four</article>{teasers}") == "One two three four"


def test_menus_inside_an_article_do_not_cut_it():
    start, end = prose(1, 12).replace("\n", " "), prose(2, 60).replace("\n", " ")
    menu = "<div role='navigation'><a href='#a'>Part one</a></div>"
    around = "<nav><a href='/'>Home</a></nav>%s<nav><a href='/'>Up</a></nav><div><a href='/x'>Another page</a></div>"
    assert main_text(around % f"<div><p>{start}</p>{menu}<p>{end}</p></div>") == f"{start}\n\n{end}"
    assert main_text(around % f"<div><p>{end}</p></div>{menu}<div><p>{end}</p></div>") == f"{end}\n\n{end}"


PARAGRAPHS = [prose(i, 50).replace("\n", " ") for i in range(1, 4)]
PLAIN_MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li><li><a href='/s'>Sport</a></li><li><a href='/w'>Weather</a></li></ul>"


@pytest.mark.parametrize("page", [
    PLAIN_MENU + "%s<p>© 2024 Example Press. All rights reserved.</p>",
    "<div class='q1'>Call us any time</div>" + PLAIN_MENU + "<div class='q2'>%s</div><div class='q3'>Made in Exampletown</div>",
    "<table><tr><td>" + PLAIN_MENU + "</td><td>%s</td></tr></table><div><a href='/a'>About</a> | <a href='/b'>Terms</a></div>",
    "<div class='topbar'>Call us</div><div class='crumbs'><a href='/'>Home</a> &gt; News</div><div>%s</div>"
    "<div class='replies'><p>" + prose(9, 40) + "</p></div><div class='gdpr-consent'>We store cookies</div>",
    "<article>%s<div><a href='/t'>Tweet</a> <a href='/m'>Mail</a></div></article>",
])
def test_text_density_finds_the_article_without_known_names(page):
    body = "<h1>A title</h1>" + "".join(f"<p>{x}</p>" for x in PARAGRAPHS)
    assert main_text(f"<html><body>{page % body}</body></html>") == "\n\n".join(["A title", *PARAGRAPHS])


def test_short_lines_and_linked_lines_inside_an_article_stay():
    talk = ["Yes.", "No.", "Why?", "Go.", "Now?", "Now."]
    lines = [PARAGRAPHS[0], *talk, PARAGRAPHS[1], "A linked source with a long and telling title", PARAGRAPHS[2]]
    body = "".join(f"<p><a href='/x'>{x}</a></p>" if "linked" in x else f"<p>{x}</p>" for x in lines)
    assert main_text(f"<div>{PLAIN_MENU}</div><div>{body}</div>") == "\n\n".join(lines)


@pytest.mark.parametrize("piece", ["<a ", "<b>", "<!-- ", "<p><b>", "</p>", "<td><b>", "&amp", "<a href='", "<![CDATA[", "<script>", "<"])
def test_broken_pages_take_time_in_line_with_their_length(piece):
    start = time.process_time()
    assert main_text(f"<p>One two</p>{piece * 40_000}").startswith("One two")
    assert time.process_time() - start < 10


def test_sample_pages_keep_the_article_alone(spark):
    pages = extract_text(spark.read.parquet(f"{data_dir('sf0.01')}/pages.parquet").filter("html is not null"))
    bare = F.regexp_extract("html", r"(?s)<article>(.*?)(</article>|$)", 1)
    for r in pages.select("text", bare.alias("article")).collect():
        import html

        want = html.unescape(re.sub(r"<[^>]*>", " ", r.article)).split()
        assert r.text.split() == want
