"""Toxicity, benchmark decontamination, fingerprints and main text on texts made up for the test."""

from __future__ import annotations

import hashlib
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.contamination import benchmark_matches, drop_contaminated
from ledgerline.llm.html_text import main_text, page_text
from ledgerline.llm.sketches import differing_digests, fingerprint, likeness, paragraph_digests, version_likeness
from ledgerline.llm.toxicity import NEIGHBOURS, Index, drop_toxic, fit, toxicity
from tests.llm.rows import documents, odd_texts, prose


def test_toxic_texts_score_high(spark):
    rows = [(i, prose(i, 40) + (" grolnak vexfoul" if i % 4 == 0 else "") + prose(-i, 20)) for i in range(400)] + [(None, None), (998, "")]
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(i, 0, int(i % 4 == 0)) for i in range(300)] + [(5_000, 1, 1), (None, 1, 1), (7, 1, None)],
                                   "doc_id long, quality int, toxic int")
    index = fit(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity(F.col("text"), index)["score"]).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert scores[None] < 0.5 and scores[998] < 0.5
    assert drop_toxic(docs, labels).count() == 302
    assert drop_toxic(docs, labels.limit(0)).count() == len(rows)


def test_copies_of_any_toxic_example_are_toxic(spark):
    odd = [prose(5_000 + i, 30) for i in range(3)]  # toxic by label, without a word that tells
    rows = [(i, prose(i, 40) + (" grolnak vexfoul" if i % 4 == 0 else "")) for i in range(200)] + [(i + j, t) for i, t in enumerate(odd, 900) for j in (0, 50)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(900 + i, 1) for i in range(3)], "doc_id long, toxic int")
    index = fit(documents(spark, rows), labels)
    scores = {r[0]: r[1] for r in documents(spark, rows).select("doc_id", toxicity(F.col("text"), index)["score"]).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0 or i >= 900) for i, _ in rows if i < 200 or i >= 900)


def test_nearest_examples_are_the_nearest():
    rng = np.random.default_rng(2)
    idf = {f"t{i}": 1 + i / 7 for i in range(40)}
    draw = lambda: {f"t{i}": int(rng.integers(1, 9)) for i in rng.choice(40, rng.integers(1, 7), replace=False)}
    index = Index([(i, i % 2, draw()) for i in range(500)], idf)
    table = np.zeros((len(index.rows), 40))
    table[index.entry, np.repeat(np.arange(40), np.diff(index.start[::index.blocks]))] = index.weight
    for _ in range(50):
        vector = index.vector(draw())
        cosine = np.round(table[:, [t for t, _ in vector]] @ np.array([w for _, w in vector]), 9)
        best = sorted(((-c, e) for e, c in enumerate(cosine) if c > 0))[:NEIGHBOURS]
        assert [c for c, _ in index.nearest(vector)] == pytest.approx([-c for c, _ in best], abs=1e-8)


def test_items_in_long_documents_are_found(spark):
    items = [(i, prose(1_000 + i, 9 + 3 * i)) for i in range(20)] + [(50, None), (51, ""), (52, "???")]
    rows = [(i, prose(i, 800) + " " + items[i][1].upper() + " " + prose(-i, 800)) for i in range(20)] + odd_texts()[:5]
    docs, table = documents(spark, [r if r[1] else (100 + r[0], r[1]) for r in rows]), spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_matches(docs, table).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(20)}
    assert all(r["containment"] >= 0.8 for r in found)
    assert drop_contaminated(docs, table).count() == len(rows) - 20
    assert drop_contaminated(docs, table.limit(0)).count() == len(rows)


def test_likeness_of_versions(spark):
    rows = [(i, t) for i, t in odd_texts() if i is not None][:39]
    texts = [t or "" for _, t in sorted(rows, reverse=True)]
    got = sorted(version_likeness(documents(spark, rows)).collect(), key=lambda r: -r["doc_id"])
    for r, text, after in zip(got, texts, [*texts[1:], texts[0]], strict=True):
        edited = text[:len(text) - len(text) // 3] + after[:len(text) // 3]
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= r["near_next"] <= 1 and 0 <= r["near_edited"] <= 1
        assert (r["fingerprint"] == r["edited_fingerprint"]) or edited != text
    long = next(r for r in got if r["doc_id"] == 11)
    assert long["near_edited"] > 0.3 > long["near_next"]


def test_fingerprints_are_subtracted_and_peeled():
    line = prose(9, 2_000).replace("\n", " ").replace("\t", " ")
    texts = [line, "new " + line, line + " new", line[:5_000] + " new" + line[5_000:], "", prose(10, 2_000)]
    owner, digests = paragraph_digests([t.encode() for t in texts])
    parts = [digests[owner == i] for i in range(len(texts))]
    for part, text in zip(parts, texts, strict=True):
        left, right = set(parts[0].tolist()), set(part.tolist())
        like = likeness((np.zeros(len(parts[0]), int), parts[0]), (np.zeros(len(part), int), part), 1)[0]
        assert like == pytest.approx(len(left & right) / len(left | right))
        found = differing_digests(fingerprint(parts[0]), fingerprint(part))
        assert found in ((left - right, right - left), None)
        if "new" in text or text == line:
            assert like > 0.9 and found is not None


def test_main_text_of_pages(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Home</a></nav>
      <article><h1>A &amp; B</h1><p>First   para<b>graph</b>
      here.</p><div class="comments"><p>Reader says hi</p></div></article><footer>Imprint</footer><script>x<y</script></body></html>"""
    assert main_text(page) == "A & B\nFirst paragraph here."
    plain = "<div><a href=1>One</a> <a href=2>Two</a></div><p>" + "It was the end of the day and he was to be with them. " * 5 + "</p><p>Short.</p>"
    assert main_text(plain).endswith("with them.\nShort.") and "One" not in main_text(plain)
    pages = spark.createDataFrame([(1, None), (2, ""), (3, "<p"), (4, "just text")], "page_id long, html string")
    assert [r[0] for r in pages.select(page_text(F.col("html"))).collect()][:2] == ["", ""]


STORY = "It was the end of the day and he was to be with them. " * 5


def test_story_outside_of_article_elements_is_kept():
    teaser = "<article><h2><a href=x>Another story of the day</a></h2><p>Short.</p></article>"
    assert main_text(f"<div><p>{STORY}</p></div>{teaser * 3}") == STORY.strip()


def test_names_of_layouts_drop_no_text():
    for name in ("site-content no-sidebar", "content has-sidebar", "post-12 comments-open", "category-social", "sidebar"):
        assert main_text(f'<div class="{name}"><p>{STORY}</p></div><div class="site-footer">Imprint</div>') == STORY.strip()


def test_texts_without_known_stop_words_are_kept():
    russian, code = "Вечером старый рыбак вернулся домой и долго смотрел на тёмную воду. " * 4, "x = compute(y); print(x); " * 10
    assert main_text(f"<nav>Меню</nav><p>{russian}</p><p>Конец.</p>") == f"{russian.strip()}\nКонец."
    assert main_text(f"<p>{STORY}</p><pre>{code}</pre><p>{STORY}</p>").split("\n")[1] == code.strip()


def test_stories_in_other_languages_and_terse_ones_are_kept():
    portuguese = "O velho pescador voltou para casa ao anoitecer e ficou muito tempo olhando a água escura do porto. " * 3
    swedish = "Den gamle fiskaren kom hem på kvällen och såg länge ut över det mörka vattnet i hamnen. " * 3
    terse = "Results: Smith first, Jones second, Brown third, Miller fourth, Baker fifth, Cooper sixth, Fisher seventh."
    for story in (portuguese, swedish):
        page = f"<nav><a href=x>Menu</a></nav><div>{story}</div><div>{story}</div><footer>Imprint</footer>"
        assert main_text(page) == f"{story.strip()}\n{story.strip()}"
    assert main_text(f"<div>{STORY}</div><div>{terse}</div><div>{STORY}</div>") == f"{STORY.strip()}\n{terse}\n{STORY.strip()}"
    assert main_text(f"<div>{STORY}</div><p>Related stories you may like</p><p>© 2024 The Example</p>") == STORY.strip()


def test_broken_tags_leave_no_markup():
    assert main_text(f'<div title="12" screen"><p>{STORY}</p></div><p class="x') == STORY.strip()
    assert main_text(f"<div title='a>b' data-x=1><p>{STORY}</p></div><div") == STORY.strip()


@pytest.mark.parametrize("tag", ["<div ", "<div>", '<div class="sidebar">', "<p a='", '<b "', "</p>", "<div></p>", "<!-- ", "<script"])
def test_time_grows_with_the_page(tag):
    def seconds(n: int) -> float:
        start = time.process_time()
        main_text(tag * n + f"<p>{STORY}</p>")
        return time.process_time() - start

    assert seconds(80_000) < 40 * max(seconds(8_000), 0.01)  # a square would be a hundredfold
