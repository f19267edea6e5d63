"""Operators that compare documents or learn from them, against brute force."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from conftest import ordered
from keyline.llm import components, repeats, simhash, site_style, toxicity
from keyline.llm.suffix_sort import SuffixSorter


def simhash_of(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components_of(nodes: int, links) -> list[int]:
    label = list(range(nodes))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicates(docs, rows, empty):
    prints = [simhash_of(text) for _, text in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    label = components_of(len(rows), links)
    smallest = {part: min((i for (i, _), own in zip(rows, label, strict=True) if own == part and i is not None), default=None) for part in set(label)}
    want = ordered((i, p - (p >> 63 << 64), smallest[part]) for (i, _), p, part in zip(rows, prints, label, strict=True))
    assert ordered(simhash.near_duplicates(docs).collect()) == want
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [row.doc_id for row in kept.collect()]
    assert ordered((i,) for i in ids if i is not None) == ordered({(i,) for i in smallest.values() if i is not None})
    assert ids.count(None) == 1
    assert simhash.near_duplicates(empty).count() == simhash.drop_near_duplicates(empty).count() == 0


def test_close_pairs_for_other_distances(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(-(1 << 62), 1 << 62, 40)
    values = {int(v) for v in base} | {int(v) ^ (1 << int(a)) ^ (1 << int(b)) for v in base for a, b in rng.integers(0, 62, (4, 2))}
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for distance, segments in ((2, 2), (3, 2), (4, 4), (1, 3)):
        want = {(a, b) for a in values for b in values if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance}
        assert {tuple(row) for row in simhash.close_pairs(frame, distance, segments).collect()} == want


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 5), (159, 300)]
    found = {row.node: row.component for row in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in (*range(101, 160), 300)}


def without_repeats(rows) -> list[tuple]:
    first: dict[bytes, int] = {}
    for name, text in rows:
        for i in range(len(text) - 49) if name is not None else ():
            first[text[i : i + 50]] = min(name, first.get(text[i : i + 50], name))
    for name, text in rows:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 49) if name is not None else ():
            if first[text[i : i + 50]] < name:
                gone[i : i + 50] = True
        runs = int(np.count_nonzero(gone & ~np.concatenate(([False], gone[:-1])))) if len(text) else 0
        yield name, len(text), int(gone.sum()), runs, bytes(np.frombuffer(text, np.uint8)[~gone])


def test_repeated_passages(docs, rows, empty):
    want = ordered(without_repeats([(i, text.encode()) for i, text in rows]))
    assert sum(row[2] for row in want) > 3000
    for most in (repeats.MOST_CONTEXTS, 1):  # sorted in one task, and window by window
        found = repeats.remove_repeats(docs, most_contexts=most).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes")
        assert ordered((*row[:4], bytes(row[4])) for row in found.collect()) == want
    assert repeats.remove_repeats(empty).count() == 0


def test_packed_contexts_do_not_grow_with_the_buckets(texts):
    table = pa.table({"id_range": [0] * len(texts), "id": range(len(texts)), "text": pa.array(texts, pa.string())})
    packed = [repeats._ask(50, 20, buckets, "text")(table).select(["anchors", "contexts", "several"]) for buckets in (4, 4000)]
    few, many = (sum(len(cell) for column in part.columns for cell in column.to_pylist()) for part in packed)
    assert few == many > 0


def test_only_contexts_that_may_share_a_window_travel():
    """Texts of random letters, made up for the test: a short common phrase sends nothing, a shared passage does."""
    rng = np.random.default_rng(3)

    def noise(size: int) -> str:
        return "".join(map(chr, rng.integers(97, 123, size)))

    def told(shared: int) -> np.ndarray:
        phrase = noise(shared)
        texts = [noise(int(rng.integers(60, 90))) + phrase + noise(70) for _ in range(2)]
        tables = [pa.table({"id": [i], "text": [text], "id_range": pa.array([i], pa.int32())}) for i, text in enumerate(texts)]
        asked = pa.concat_tables([repeats._ask(50, 20, 1, "text")(table) for table in tables])
        return np.frombuffer(b"".join(repeats._answer(50_000)(asked)["states"].to_pylist()), np.uint8)

    assert all(told(int(size)).any() for size in rng.integers(50, 80, 200))
    assert sum(told(28).any() for _ in range(200)) < 20


def test_suffixes_sort_and_repeat():
    rng = np.random.default_rng(2)
    data = rng.integers(97, 99, 4000).astype(np.uint8)
    starts, groups = rng.integers(0, 3950, 700), np.sort(rng.integers(0, 30, 700))
    order, equal = SuffixSorter(data, 20).repeats(starts, groups)
    keys = [(int(g), data[s : s + 20].tobytes()) for s, g in zip(starts, groups, strict=True)]
    want = sorted(range(700), key=lambda i: (keys[i], i))
    assert order.tolist() == want
    assert equal.tolist() == [i > 0 and keys[want[i]] == keys[want[i - 1]] for i in range(700)]


def test_toxicity_learns_words_and_pairs(spark):
    # Invented words: "zug" is an insult; "mod" and "gru" are one only together.
    rng = np.random.default_rng(4)
    rows = []
    for i in range(1500):
        words = [f"w{k}" for k in rng.integers(0, 200, 30)]
        kind = i % 6
        words += {0: ["zug"], 1: ["mod", "gru"], 2: ["mod"], 3: ["gru"]}.get(kind, [])
        rows.append((i, " ".join(rng.permutation(words)), int(kind < 2)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_documents(frame.select("doc_id", "text"), frame.where("doc_id < 1000").select("doc_id", "toxic"))
    held_out = toxicity.score_documents(frame.where("doc_id >= 1000"), model).join(frame.select("doc_id", "toxic"), "doc_id")
    assert held_out.where((F.col("score") >= 0.5) == (F.col("toxic") == 1)).count() > 475
    odd = toxicity.score_documents(spark.createDataFrame([(1, None), (2, ""), (None, "zug")], "doc_id long, text string"), model)
    assert all(0 <= row.score <= 1 for row in odd.collect())
    none = frame.limit(0)
    assert toxicity.score_documents(frame.limit(3), toxicity.fit_documents(none, none)).agg(F.round(F.max("score"), 6)).first()[0] == 0.25


ARTICLE = "<!DOCTYPE html><html><head><title>t</title><script>var t='</p>';</script></head><body class=wide><nav><li>Home<li>About</nav>" \
    "<div class='ad box'>Buy</div><article><h1>Head &amp;  more</h1><p><b>One\n two<p>Three<br>four<div class='comments'><p>First!</div></article>" \
    "<form>Mail <input></form><footer>&copy; us</footer></body></html>"


def test_main_text_of_articles(spark):
    pages = [(1, "http://a.example/x", ARTICLE), (2, None, None), (3, "bad", ""), (None, "http://a.example/y", "<p>open < text"), (1, "http://a.example/x", ARTICLE)]
    found = site_style.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    text = "Head & more\nOne two\nThree four"
    assert ordered((row.page_id, row.text) for row in found) == ordered([(1, text), (1, text), (2, ""), (3, ""), (None, "open < text")])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<div class='content has-sidebar'><p>Text</div>", "Text"),
        ("<div class=no-sidebar><article><p>Text</article></div>", "Text"),
        ("<article class='post hidden-print'>Text</article>", "Text"),
        ("<div style='overflow:hidden' data-role='menu' title='class=ad'>Text</div>", "Text"),
        ("<div class='widget'><h1>Head</h1><article>Text<div class=share>Send</div></article><nav>Home</nav></div><div class=widget>Links</div>", "Head\nText"),
        ("<main><h1>Head</h1><div class=promo><article>Text<div class=comments><article>First!</article></div></article></div></main>", "Head\nText"),
        ("<article class=notice>Text</article>", "Text"),
        ("<article>Text</article><div id=comments class='comments-area'><article class=comment-body>First!</article></div>", "Text"),
        ("<p>Text</p><div hidden>No</div><div class='site-footer'>No</div><div CLASS='box ad'>No</div><div role=navigation>No</div>", "Text"),
    ],
)
def test_names_of_wrappers_keep_the_main_text(page, text):
    assert "\n".join(words for _, role, words in site_style.page_blocks(page) if role) == text


def test_style_tree_finds_presentation_without_markup(spark):
    page = "<div class=a><span>{}</span></div><div class=b>text number {}</div><div class=c>All rights</div>"
    pages = [(i, f"https://Site.example:80/{i}", page.format("Menu" if i % 2 else "Links", i)) for i in range(40)]
    pages += [(99, "https://small.example/", page.format("Menu", 99))]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert {row.page_id: row.text for row in site_style.extract_main_text(frame).collect()} == {i: f"text number {i}" for i, *_ in pages}


def test_notices_repeated_in_articles_go_and_copied_articles_stay(spark):
    page = "<article id=post-{0}><p>The text of article {0}, which is longer than the notice.</p>{1}<p>Follow us for more</p></article>"
    quote = "<p>A quotation</p>"
    pages = [(i, page.format(i, quote if i % 3 == 0 else "")) for i in range(12)]
    paragraphs = [f"Paragraph {i} of a text that stands at many addresses." for i in range(8)]
    # Each copy has another word in one paragraph.
    for i in range(16):
        edited = [text.replace("many", f"{i} other") if j == i % 8 else text for j, text in enumerate(paragraphs)]
        pages.append((100 + i, f"<article id=post-{100 + i}><p>{'<p>'.join(edited)}<p>Follow us for more</article>"))
    frame = spark.createDataFrame([(i, "http://a.example/", html) for i, html in pages], "page_id long, url string, html string")
    found = {row.page_id: row.text.split("\n") for row in site_style.extract_main_text(frame).collect()}
    assert all(found[i] == [f"The text of article {i}, which is longer than the notice.", *["A quotation"] * (i % 3 == 0)] for i in range(12))
    assert all(len(found[100 + i]) == 8 for i in range(16))


def test_footers_of_small_sites_go_however_many_sites_there_are(spark):
    page = "<div class=text>text number {} of site {}</div><div class=end>Made by {}</div>"
    pages = [(10 * site + i, f"http://{site}.example/{i}", page.format(i, site, site)) for site in range(30) for i in range(2)]
    copy = "<div class=date>{}</div><div class=text>A text that two addresses of a site show with another date</div>"
    pages += [(1000 + i, f"http://copies.example/{i}", copy.format(i)) for i in range(2)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {row.page_id: row.text for row in site_style.extract_main_text(frame).collect()}
    assert all(found[10 * site + i] == f"text number {i} of site {site}" for site in range(30) for i in range(2))
    assert all(found[1000 + i].endswith("with another date") for i in range(2))


def test_pipeline_keeps_clean_documents(spark, sf0001):
    if not os.environ.get("TOKENIZER_DIR"):
        return
    import corpus_pipeline

    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns
        docs = kept
    found = corpus_pipeline.run(spark, sf0001)
    assert 0 < found.count() == docs.count()
    assert found.where("n_tokens = 0").count() <= docs.where("text = ''").count()
