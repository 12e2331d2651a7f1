"""Operators on texts against brute force. All texts are made up for the tests."""

import hashlib
import random
import re
import tracemalloc

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_contaminated
from tidemark.llm import near_copies
from tidemark.llm import texts as texts_module
from tidemark.llm.decontaminate import contaminated_spans, contamination
from tidemark.llm.license_rules import NAMES, NOTICES, TEXTS
from tidemark.llm.licenses import Spans, detect
from tidemark.llm.main_text import extract_main_text, main_text
from tidemark.llm.near_copies import near_copy_components
from tidemark.llm.repeated_passages import without_repeated_passages
from tidemark.llm.texts import bucket_count

SCHEMA = "doc_id bigint, text string, n_words int"


def made_up_texts(seed):
    """Texts with copies, near-copies, shared passages and odd rows."""
    draw = random.Random(seed)
    words = [f"w{number}" for number in range(400)]
    passage = " ".join(draw.choices(words, k=30))
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(60)]
    base = draw.choices(words, k=150)
    for _ in range(60):
        changed = list(base)
        for place in draw.sample(range(len(base)), draw.randint(0, 8)):
            changed[place] = draw.choice(words)
        texts.append(" \n".join(changed))
    texts += texts[:10] + [f"{text} {passage} {text}" for text in texts[:20]]
    return [*texts, "", None, "one", " \t ", "É ü 漢字", "long " * 3000]


@pytest.fixture(scope="module")
def texts():
    return list(enumerate(made_up_texts(5)))


def frame(spark, rows):
    return spark.createDataFrame([(key, text, 0) for key, text in rows], SCHEMA)


@pytest.mark.parametrize(("length", "percent"), [(5, 80), (3, 90)])
def test_near_copies_equal_brute_force(spark, texts, length, percent):
    sets = {}
    for key, text in texts:
        words = (text or "").lower().encode().split()
        sets[key] = {tuple(words[at : at + length]) for at in range(max(1, len(words) - length + 1))} if words else set()
    component = {key: key for key in sets}
    for one in sets:
        for other in range(one):
            shared = len(sets[one] & sets[other])
            if shared and 100 * shared >= percent * len(sets[one] | sets[other]):
                low, high = sorted((component[one], component[other]))
                component = {key: low if value == high else value for key, value in component.items()}
    found = near_copy_components(frame(spark, texts), shingle_words=length, similar_percent=percent).collect()
    assert {row["doc_id"]: tuple(row[1:]) for row in found} == {key: (len(sets[key]), component[key]) for key in sets}


@pytest.mark.parametrize("limits", [{"CHUNK_SETS": 4}, {"CHUNK_TOKENS": 700}])
def test_groups_of_many_chunks_keep_all_links(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(near_copies, name, value)
    draw = random.Random(8)
    words = [f"w{number}" for number in range(3000)]
    # Each text changes a little from the one before, so the ends of a chain are far apart and still linked.
    rows = []
    for _ in range(3):
        text = draw.choices(words, k=120)
        for _ in range(40):
            text[draw.randrange(len(text))] = draw.choice(words)
            rows.append((len(rows), " ".join(text)))
    found = near_copy_components(frame(spark, rows)).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == {key: key // 40 * 40 for key, _ in rows}


def test_buckets_grow_in_number_not_in_size(spark, monkeypatch):
    monkeypatch.setattr(texts_module, "BUCKET_BYTES", 100)
    assert bucket_count(frame(spark, [(key, "é" * 500) for key in range(100)])) == 1000
    assert bucket_count(frame(spark, [])) == bucket_count(frame(spark, [(1, None)])) > 0


def test_repeated_passages_equal_brute_force(spark, texts):
    first, expected = {}, {}
    for key, text in texts:
        words, gone = (text or "").encode().split(), set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), key) < key:
                gone.update(range(at, at + 13))
        kept = b" ".join(word for at, word in enumerate(words) if at not in gone).decode()
        expected[key] = (len(words), len(gone), kept)
    found = without_repeated_passages(frame(spark, texts)).collect()
    assert {row["doc_id"]: tuple(row[1:]) for row in found} == expected


def test_contamination_equals_brute_force(spark, texts):
    items = [("a", " ".join(texts[3][1].split()[:25])), ("b", texts[70][1]), ("c", "w1 w2"), ("c", "w3"), ("d", None), ("e", "")]
    windows = {}
    for item, text in items:
        words = (text or "").split()
        size = min(10, len(words))
        for at in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[at : at + size]), set()).add(item)
    expected = {}
    for key, text in texts:
        words, hit, seen = (text or "").lower().split(), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    seen |= found
        expected[key] = (len(words), len(hit), sorted(seen))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = contamination(frame(spark, texts), benchmark).collect()
    assert {row["doc_id"]: tuple(row[1:]) for row in found} == expected
    clean = contamination(frame(spark, texts), benchmark.limit(0))
    assert clean.where("n_hit > 0").count() == 0


def test_items_that_share_a_passage_do_not_multiply_what_is_found(spark):
    passage = " ".join(f"p{number}" for number in range(20))
    benchmark = spark.createDataFrame([(key, f"{passage} own{key}") for key in range(50)], "item_id int, text string")
    documents = frame(spark, [(key, f"so {passage}") for key in range(5)])
    _, spans = contaminated_spans(documents, benchmark)
    assert spans.select("doc_id", "first_word").distinct().count() == 5 * 11
    assert spans.count() <= 5 * 11 * 6
    found = contamination(documents, benchmark).collect()
    assert [(row["n_hit"], row["items"]) for row in found] == [(20, sorted(map(str, range(50))))] * 5


def test_documents_without_an_id_are_checked_each_on_its_own(spark, scratch):
    passage = " ".join(f"p{number}" for number in range(12))
    rows = [(None, f"so {passage}"), (None, "clean text"), (None, None), (1, passage), (2, "clean text")]
    spark.createDataFrame([("a", passage)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = contamination(frame(spark, rows), spark.read.parquet(f"{scratch}/benchmark.parquet")).collect()
    key = str
    assert sorted(((row["doc_id"], row["n_words"], row["n_hit"]) for row in found), key=key) == sorted(
        [(None, 13, 12), (None, 2, 0), (None, 0, 0), (1, 12, 12), (2, 2, 0)], key=key
    )
    kept = drop_contaminated(spark, frame(spark, rows), scratch).collect()
    assert sorted(((row["doc_id"], row["text"]) for row in kept), key=key) == sorted(
        [(None, "clean text"), (None, None), (2, "clean text")], key=key
    )


@pytest.mark.parametrize("operator", [near_copy_components, without_repeated_passages])
def test_empty_table_gives_empty_result(spark, operator):
    assert operator(frame(spark, [])).count() == 0


def test_licences_keep_base_phrases_and_the_strongest_rule():
    words, found = detect("Text. Licensed under the Apache License, Version 2.0. And mit license MIT License!")
    assert words == 14
    labels = [(one["label"], one["base"], one["first_word"]) for one in found]
    assert ("apache", True, 4) in labels and ("apache-2.0", False, 1) in labels
    assert [place for label, base, place in labels if label == "mit" and base] == [10, 12]
    assert detect(None) == (0, [])
    assert {one["label"] for one in detect("SPDX-License-Identifier: GPL-3.0-or-later")[1]} == {"gpl-3.0"}


def spellings(pattern):
    """Every text that a pattern without open repeats can match."""
    found = [""]
    for kind, value in pattern:
        match str(kind):
            case "LITERAL":
                parts = [chr(value)]
            case "IN":
                parts = [
                    chr(code)
                    for sort, what in value
                    for code in (range(what[0], what[1] + 1) if str(sort) == "RANGE" else [what])
                ]
            case "MAX_REPEAT":
                assert value[:2] == (0, 1)
                parts = ["", *spellings(value[2])]
            case "SUBPATTERN":
                parts = spellings(value[3])
            case "BRANCH":
                parts = [text for branch in value[1] for text in spellings(branch)]
            case other:
                raise ValueError(other)
        found = [text + part for text in found for part in parts]
    return found


def test_spans_know_whether_one_contains_another():
    draw, spans, added = random.Random(1), Spans(), []
    for _ in range(3000):
        start = draw.randint(0, 2000)
        end = start + draw.randint(1, 60)
        contained = any(low <= start and end <= high for low, high in added)
        assert spans.contain(start, end) == contained
        if not contained:
            spans.add(start, end)
            added.append((start, end))


def test_every_spelling_of_a_licence_holds_its_keyword():
    assert "bsd-3" in {one["label"] for one in detect("Under the Modified BSD License")[1]}
    lines = [line.split("|", 2) for table in (NAMES, TEXTS) for line in table.strip().splitlines()]
    rules = [(keyword.strip(), pattern.strip()) for _, keyword, pattern in lines]
    rules += [(keyword, opening) for keyword, opening, _ in NOTICES]
    parsed = [(keyword, re._parser.parse(pattern)) for keyword, pattern in rules]
    assert [(keyword, text) for keyword, tree in parsed for text in spellings(tree) if keyword not in text] == []


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><ul><li>Menu</ul></nav><div class='ad box'>Buy</div><article>"
        "<h1>Big &amp; small</h1><p><b>One\n two<br>three<p>Four<script>x('</p>')</script><div id=comments><p>Nice!</div>"
        "</article><footer>End</footer>"
    )
    assert main_text(page, frozenset()) == "Big & small\nOne two three\nFour"
    plain = [
        (key, "https://a.example/x", f"<body><div>Join us today</div><div><p>Story {key} goes on</p></div><div>Legal</div>")
        for key in range(8)
    ]
    rows = [*plain, (98, None, None), (99, "no host", "<p>Alone")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    expected = {key: f"Story {key} goes on" for key in range(8)} | {98: "", 99: "Alone"}
    assert {row["page_id"]: row["text"] for row in found} == expected


@pytest.mark.parametrize(
    "page",
    [
        "<body class='single has-sidebar'><nav>Menu</nav><article><p>The story</article>",
        "<body class='sidebar'><p>The story</p><footer>End</footer>",
        "<body><div id='page' class='header-fixed'><article><p>The story</article></div>",
        "<body><form action='/'><div class='header'>Site</div><div><p>The story</p></div></form>",
        "<body><nav><a href='/'>Menu</a></nav><article>The story</article><footer>A footer that is longer</footer>",
        "<body><main><form><nav><a href='/'>A long menu of links</a></nav><article>The story</article></form></main>",
    ],
)
def test_containers_of_the_whole_page_are_not_around_its_text(page):
    assert main_text(page, frozenset()) == "The story"


def test_comments_and_teasers_do_not_stand_for_the_article():
    story = "<div class='entry-content'><p>The story goes on and on</p></div>"
    comments = "<article class='comment-body'><p>Nice, and so much longer than the story!</article>"
    assert main_text(f"<body>{story}{comments}", frozenset()) == "The story goes on and on"
    teaser = "<article><a href='/next'>Read next</a></article>"
    assert "The story goes on and on" in main_text(f"<body>{story}{teaser}", frozenset())
    assert main_text(f"<body>{story}<aside><article>Next</article></aside>", frozenset()) == "The story goes on and on"


def texts_of_pages(spark, pages):
    rows = [(key, "https://a.example/x", page) for key, page in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    return [row["text"] for row in sorted(found)]


def test_copies_of_an_article_are_no_template(spark):
    copy = "<body><div>Join us today</div><div><p>The same story</p><p>It ends</p></div><div class='ad'>Buy {}</div>"
    others = [f"<body><div>Join us today</div><div><p>Story {key}</p><p>End {key}</p></div>" for key in range(5)]
    found = texts_of_pages(spark, [copy.format(key) for key in range(6)] + others)
    assert found == ["The same story\nIt ends"] * 6 + [f"Story {key}\nEnd {key}" for key in range(5)]


def test_notices_inside_articles_are_template(spark):
    page = "<body><article><p>Story {0} goes on</p><div class='x1'>Write to our desk</div><p>End {0}</p></article>"
    assert texts_of_pages(spark, map(page.format, range(6))) == [f"Story {key} goes on\nEnd {key}" for key in range(6)]


def test_versions_of_one_article_keep_its_text(spark):
    story = "".join(f"<p>Paragraph {number} of the story</p>" for number in range(9))
    found = texts_of_pages(spark, [f"<body><article>{story}<p>Seen {key}</p></article>" for key in range(6)])
    assert all(text.startswith("Paragraph 0 of the story\n") and text.endswith(f"Seen {key}") for key, text in enumerate(found))


def test_digest_of_nothing_is_that_of_the_empty_text(spark):
    row = spark.range(1).select(F.sha2(F.concat_ws(",", F.array().cast("array<string>")), 256)).first()
    assert row[0] == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize(
    "part",
    [
        "<div class='cookie-notice'><p>{}</p></div>",
        "<div class='advert'>{}</div>",
        "<div class='sidebar'><nav><a href='/'>Menu</a></nav><p>{}</p></div>",
        "<form action='/subscribe'><p>{}</p><input></form>",
        "<section id='newsletter'><form><p>{}</p></form></section>",
    ],
)
@pytest.mark.parametrize("story", ["<article><p>A short story</p></article>", "<div><p>A short story</p></div>"])
def test_parts_around_a_short_article_stay_apart_at_any_length(part, story):
    longer = part.format("We tell you at great length what this is about. " * 20)
    assert main_text(f"<body>{story}{longer}", frozenset()) == "A short story"
    assert main_text(f"<body>{longer}{story}", frozenset()) == "A short story"


def test_unclosed_tags_cost_memory_in_proportion():
    def peak(tags):
        tracemalloc.start()
        assert main_text("<div>x</section>" * tags, frozenset()).count("x") == tags
        size = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return size

    assert peak(40_000) < 6 * peak(10_000)
