"""Near duplicates, tokens, packing, licences, pages, quality and the pipeline's hand-over."""

import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from keelson.llm import licence_scan, near_duplicates, quality_classifier
from keelson.llm.curve_packing import hilbert_key, pack_sequences
from keelson.llm.html_extraction import main_text
from keelson.llm.near_duplicates import signatures
from keelson.llm.token_counts import attribute_tokens, section_tokens
from keelson.llm.tokenizer import load_tokenizer, vocabulary_path
from tests.llm.corpora import ODD, frame, sentence, words


def test_near_duplicates_equal_all_pairs(spark):
    rnd = random.Random(8)
    texts = list(ODD)
    for _ in range(25):
        base = sentence(rnd, 150).split()
        texts.append(" ".join(base))
        for _ in range(rnd.randrange(4)):
            copy = list(base)
            for _ in range(rnd.choice([0, 1, 2, 6])):
                copy[rnd.randrange(len(copy))] = "new"
            texts.append(", ".join(copy))
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    names = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                one, two = sorted((names[a], names[b]))
                names = [one if n == two else n for n in names]
    got = near_duplicates.duplicate_classes(frame(spark, texts))
    assert {r.doc_id: r.class_id for r in got.collect()} == dict(enumerate(names))
    kept = near_duplicates.drop_near_duplicates(frame(spark, texts))
    assert {r.doc_id for r in kept.collect()} == {i for i, n in enumerate(names) if i == n}
    assert near_duplicates.duplicate_classes(frame(spark, texts).limit(0)).count() == 0


def test_crowded_buckets_are_compared_to_the_end(spark):
    rnd = random.Random(3)
    page = sentence(rnd, 100)
    single = [f"{page} {sentence(rnd, 30)}" for _ in range(12)]
    pairs = [f"{page} {sentence(rnd, 30)}" for _ in range(8)]
    texts = [*single, *pairs, *(f"{text} new" for text in pairs)]
    got = near_duplicates.duplicate_classes(frame(spark, texts), bands=1, rows=1)
    assert {r.doc_id: r.class_id for r in got.collect()} == {i: i if i < 20 else i - 8 for i in range(28)}


def test_copies_may_repeat_a_passage_more_often(spark):
    rnd = random.Random(5)
    texts = []
    for _ in range(12):
        start, passage = sentence(rnd, 80), sentence(rnd, 24)
        texts += [f"{start} {passage}", f"{start} {' '.join([passage] * 12)}"]
    got = near_duplicates.duplicate_classes(frame(spark, texts))
    assert {r.doc_id: r.class_id for r in got.collect()} == {i: i - i % 2 for i in range(24)}


def test_rows_without_id_stay_and_repeated_deliveries_go(spark):
    rows = [(None, "a b c"), (None, "a b c"), (None, None), (1, "a b c"), (1, "a b c"), (2, "A, b, c"), (3, None),
            (3, None)]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [*rows[:4], rows[6]]))


def test_signatures_estimate_probability_jaccard():
    weights = {0: (3.0, 1.0), 1: (1.0, 1.0), 2: (2.0, 0.0), 3: (0.0, 4.0), 4: (5.0, 5.0)}
    want = sum(1 / sum(max(x / a, y / b) for x, y in weights.values()) for a, b in weights.values() if a and b)
    ids = np.array(list(weights), np.uint64) * np.uint64(977) + np.uint64(5)
    equal = []
    for salt in range(20):
        one, two = (signatures(np.zeros(np.count_nonzero(w), int), ids[w > 0] + np.uint64(salt << 20), w[w > 0], 1, 200)
                    for w in np.array(list(weights.values())).T)
        equal.append((one == two).mean())
    assert np.mean(equal) == pytest.approx(want, abs=0.03)


def test_hilbert_neighbours_touch():
    axes = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_key(axes, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(axes[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_packing_holds_every_token_once(spark):
    texts = [*ODD, *(sentence(random.Random(i), 40 * i) for i in range(30))]
    tokenizer = load_tokenizer(vocabulary_path())
    rows = pack_sequences(frame(spark, texts), size=256).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in own])
        assert ids.tolist() == [*tokenizer.encode(text or "").tolist(), 0]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own)])[:-1].tolist()
        size = sum(r.length for r in own)
        assert size <= 256 and size & (size - 1) == 0


def test_boundary_tokens_go_by_the_rule():
    bounds, sizes = np.array([0, 4, 10]), np.array([3, 2, 5])  # the second token lies half on either side
    assert attribute_tokens(bounds, sizes, "first").tolist() == [2, 1]
    assert attribute_tokens(bounds, sizes, "last").tolist() == [1, 2]
    assert attribute_tokens(bounds, sizes, "share").tolist() == [1.5, 1.5]


@pytest.mark.parametrize("rule", ["first", "last", "share"])
def test_section_tokens_add_up(spark, rule):
    tokenizer = load_tokenizer(vocabulary_path())
    rows = section_tokens(frame(spark, ODD), rule=rule).groupBy("doc_id").sum("n_tokens").collect()
    assert {r[0]: round(r[1], 6) for r in rows} == {i: len(tokenizer.encode(t or "")) for i, t in enumerate(ODD)}


def test_licence_notices(spark):
    texts = [*ODD, "Some text\nreleased under the MIT licence\nReleased under the MIT license!",
             "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0."]
    rows = licence_scan.find_licences(frame(spark, texts)).collect()
    assert {(r.doc_id - len(ODD), r.line, r.licence) for r in rows} == {
        (0, 3, "MIT"), (1, 1, "GPL-3.0"), (2, 1, "CC-BY-NC-4.0")}
    assert all(0.8 <= r.score <= 1 for r in rows)


def test_licence_notices_within_and_across_lines(spark):
    grant = licence_scan.TEMPLATES[3][1].split()
    wrapped = "\n".join(" ".join(grant[i:i + 11]) for i in range(0, len(grant), 11))
    texts = [f"MIT License\n\nCopyright (c) the authors\n\n{wrapped}\n\nThe above copyright notice shall be included.\n"
             + sentence(random.Random(2), 120),
             "First line\nOur data set is released under the MIT License and may be used by anyone.",
             "The driver's license was released under the bridge."]
    rows = licence_scan.find_licences(frame(spark, texts)).collect()
    assert {(r.doc_id, r.line, r.licence) for r in rows} == {(0, 5, "MIT"), (1, 2, "MIT")} and len(rows) == 2


def test_licence_notices_equal_every_comparison(spark):
    rnd = random.Random(4)
    texts = []
    for _ in range(300):
        made = words(rnd.choice(licence_scan.TEMPLATES)[1])
        for _ in range(rnd.randrange(4)):
            made[rnd.randrange(len(made))] = rnd.choice(["by", "new", "license"])
        texts.append(" ".join(made[rnd.randrange(2):]))

    def pairs(text):
        own = words(text)
        return set(zip(own, own[1:]))

    def best(text):
        own = pairs(text)
        return max(2 * len(own & known) / (len(own) + len(known)) for known in templates)

    templates = [pairs(wording) for _, wording in licence_scan.TEMPLATES]
    sizes = [len(words(wording)) for _, wording in licence_scan.TEMPLATES]

    def best_passage(text):
        own = words(text)
        return max((2 * len(held & known) / (len(held) + len(known)) for known, size in zip(templates, sizes)
                    for i in range(len(own) - size + 1) for held in [pairs(" ".join(own[i:i + size]))]), default=0)

    scores = [max(best(t), best_passage(t)) for t in texts]
    expected = {i: score for i, score in enumerate(scores) if score >= 0.8}
    found = licence_scan.find_licences(frame(spark, texts)).groupBy("doc_id").agg(F.max("score").alias("score")).collect()
    assert {r.doc_id: r.score for r in found} == pytest.approx(expected)
    assert 0 < len(expected) < len(texts)


ARTICLE = "It is the first part of a text that has the words of any language in it, and that is enough to be kept."


@pytest.mark.parametrize("paragraph", [
    "Вчера вечером жители небольшого города собрались на площади, чтобы обсудить новый мост через реку и его стоимость.",
    "Wczoraj wieczorem mieszkańcy miasteczka zebrali się na rynku, aby omówić budowę nowego mostu przez rzekę.",
    "昨天晚上，小城的居民聚集在广场上，讨论横跨河流的新桥以及它的费用。市长说，工程将在明年春天开始，预计需要两年时间才能完成，届时两岸的居民往来将更加方便。",
    "اجتمع سكان المدينة الصغيرة مساء أمس في الساحة لمناقشة الجسر الجديد فوق النهر وتكلفته وموعد البدء في بنائه.",
    "Tegnap este a kisváros lakói összegyűltek a téren, hogy megvitassák az új híd építését és annak várható költségeit.",
])
def test_paragraphs_of_many_languages_are_text(paragraph):
    page = f"<div><a href=x>{paragraph}</a></div><p>{paragraph}</p><p>{paragraph}</p>"
    assert main_text(page) == f"{paragraph}\n\n{paragraph}"


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p>", ""), ("plain &amp; short", "plain & short"),
    (f"<nav><a href=x>Home</a></nav><article><h1>Title</h1><p><b>One&nbsp;\n two<br>three<p>{ARTICLE}</article>"
     "<div class='comments'><p>It is the best of all that I have read in this place for years and years.</div>",
     f"Title\n\nOne two three\n\n{ARTICLE}"),
    (f"<div class=ad>Buy it<div>now</div></div><p>{ARTICLE}</p><p>Short.</p><p>{ARTICLE}</p><script>'</p>'</script>"
     "<p><a href=x>One link</a></p><footer>The end", f"{ARTICLE}\n\nShort.\n\n{ARTICLE}"),
    (f"<article class='post category-social tag-search'><p>{ARTICLE}</article>", ARTICLE),
    (f"<div class='content has-sidebar'><p>{ARTICLE}</div><div class='widget-area'>{ARTICLE[:80]}</div>", ARTICLE),
    (f"<p>Title</p><div class='sidebar-right'><p>{ARTICLE}</p><nav>Home</nav></div>", f"Title\n\n{ARTICLE}"),
    ("<div id='cookie-banner'>We use cookies<article><p>Text</p></article>", "Text"),
])
def test_page_text(page, text):
    assert main_text(page) == text


def test_grades_of_unseen_documents(spark):
    rnd = random.Random(4)
    marks = {0: ["awful", "nasty"], 1: ["***", "###"], 2: []}  # made-up signs of the lower grades
    texts, grades = [], []
    for i in range(900):
        own = sentence(rnd, 60).split()
        for mark in marks[i % 3]:
            own.insert(rnd.randrange(60), mark)
        texts.append(" ".join(own))
        grades.append(i % 3)
    cells, at = quality_classifier.hashed_features(pa.array(texts))
    model = quality_classifier.fit_ordinal(cells[:at[600]], at[:601], np.array(grades[:600]))
    expected = model.above(cells, at)[600:].sum(1)
    assert (np.round(expected) == grades[600:]).mean() > 0.95
    assert (np.diff(model.thresholds) >= 0).all()
    ratings = spark.createDataFrame([*enumerate(grades[:600]), (10**6, 1), (700, None)], "doc_id long, grade int")
    kept = quality_classifier.select_documents(frame(spark, [*texts, *ODD]), ratings)
    assert kept.columns == ["doc_id", "text", "text_length", "keep", "hits"]
    ids = {r.doc_id for r in kept.collect()}
    good = {i for i in range(600, 900) if grades[i] == 2}
    assert len(ids & good) > 0.9 * len(good)
    assert len(ids & {i for i in range(600, 900) if grades[i] < 2}) < 20
    assert quality_classifier.select_documents(frame(spark, texts), ratings.limit(0)).count() >= 0


PROSE = "This is a paragraph of the article, and it is long enough to be read as such by the rules of the reader."


@pytest.mark.parametrize("markup, text", [
    ("<h2><a href=/a>Linked title</a></h2><p><a href=/b>Linked paragraph</a></p>", "Linked title\n\nLinked paragraph"),
    ("<figure><img src=x><figcaption>A caption</figcaption></figure>", "A caption"),
    ("<p>Let <math><mi>x</mi></math> be <label>named</label>.</p>", "Let x be named."),
    ("<p title=it's>One.</p><p title='a > b'>Two.</p>", "One.\n\nTwo."),
    ("<ul><li><a href=/c>More stories</a></li></ul>", ""),
    ("<div class='user-comments'><p>Nice!</p></div><div class=advertisement-slot><p>Buy</p></div>", ""),
    ("<section class='category-comments'><p>On letters.</p></section>", "On letters."),
])
def test_parts_of_an_article(markup, text):
    page = f"<html><body><aside><article><p>Teaser {PROSE}</p></article></aside><article><p>{PROSE}</p>{markup}</article>"
    assert main_text(page) == f"{PROSE}\n\n{text}".strip()


@pytest.mark.parametrize("piece", ["<p ", "<p a=\"", "<p a='<b ", "<div class=x", "</p", "<!-", "<aside><p>"])
def test_broken_markup_takes_linear_time(piece):
    start = time.perf_counter()
    main_text(piece * (1_000_000 // len(piece)))
    assert time.perf_counter() - start < 10  # about a second; squares of this length take hours


def test_every_wording_names_its_own_licence(spark):
    texts, names = [], []
    for name, wording in licence_scan.TEMPLATES:
        wrapped = wording.split()
        lines = [" ".join(wrapped[i:i + 9]) for i in range(0, len(wrapped), 9)]
        texts += [wording, "Some words of our own come first.\n" + "\n".join(lines) + "\nThe code follows here."]
        names += [name, name]
    rows = frame(spark, texts)
    found = licence_scan.find_licences(rows.union(rows)).groupBy("doc_id").agg(
        F.count("*").alias("n"), F.max_by("licence", "score").alias("licence")).collect()
    assert {r.doc_id: (r.n, r.licence) for r in found} == {i: (1, name) for i, name in enumerate(names)}
