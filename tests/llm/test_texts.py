"""Benchmark passages, tokens, repeats, scores, pages, licenses and stand-ins on small invented rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from rows import documents, frame

from tiedmix.llm import bpe, decontaminate, html_text, language_model, licenses, repeats, surrogates


def test_benchmark_passages_with_replaced_words(spark):
    item = " ".join(f"q{i}" for i in range(30))
    changed = re.sub(r"\bq(7|19)\b", "other", item)
    rows = [*documents(), (200, f"before it {item} after"), (201, f"Some Words {changed.upper()}"), (202, " ".join(item.split()[:5])), (None, item)]
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id int, text string")
    found = decontaminate.benchmark_overlaps(frame(spark, rows), benchmark).collect()
    assert {(r.doc, r.item_id, r.matched_words) for r in found} == {(200, 1, 30), (201, 1, 28), (None, 1, 30)}
    assert decontaminate.without_benchmark(frame(spark, rows), benchmark).count() == len(rows) - 3


def test_short_benchmark_items_anywhere_in_a_text(spark):
    item = [f"q{i}" for i in range(10)]
    rows = [(10 * before + i, " ".join([*["other"] * before, *item[:i], "replaced", *item[i + 1 :]])) for before in range(4) for i in range(10)]
    rows += [(100 + before, " ".join(["other"] * before + item)) for before in range(4)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    found = decontaminate.benchmark_overlaps(frame(spark, rows), benchmark).collect()
    assert {r.doc: r.matched_words for r in found} == {doc: 10 if doc >= 100 else 9 for doc, _ in rows}


def test_passages_of_long_benchmark_items(spark):
    item = [f"q{i}" for i in range(300)]
    quotes = {1: item[100:200], 2: item[40:53], 3: [*item[:6], "x", *item[7:11], "y", *item[12:15]], 4: item[40:52], 5: [w for i in range(0, 60, 12) for w in (*item[i : i + 10], "x", "y")]}
    rows = [(doc, " ".join(["before", *words, "after"])) for doc, words in quotes.items()]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    found = decontaminate.benchmark_overlaps(frame(spark, rows), benchmark).collect()
    assert {(r.doc, r.matched_words, r.first_word, r.last_word) for r in found} == {(1, 100, 1, 100), (2, 13, 1, 13), (3, 13, 1, 15), (5, 50, 1, 58)}


def test_tokens_equal_those_of_the_whole_text(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as f:
        tokenizer = bpe._load(f.read())
    draw = random.Random(4)
    parts = ["the", "'re", "'", "!!", "é", "é", " ", "\n", "12", "<|endoftext|>", "日本", "tion", "ß", "İ", "😀", "ing"]
    rows = [*documents(), *((300 + i, "".join(draw.choice(parts) for _ in range(600))) for i in range(20))]
    found = {r.doc_id: r for r in bpe.encode_texts(frame(spark, rows), file, piece=50).collect()}
    for doc, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[doc].ids, "<u4").tolist() == ids
        assert found[doc].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_carried_columns_keep_their_types(spark):
    df = frame(spark, [(1, "a b"), (2, "long " * 50), (3, None)]).selectExpr(
        "doc_id", "text", "timestamp'2026-01-02 03:04:05.123456' as at", "map(7, 'x') as `by.number`", "cast(null as decimal(9,2)) as none", "'own' as row", "1 as ids")
    found = bpe.encode_texts(df, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), piece=60)
    assert found.columns == ["doc_id", "at", "by.number", "none", "row", "ids", "decoded"]
    assert {(r[0], r[1], tuple(r[2].items()), r[3], r[4]) for r in found.collect()} == {
        (i, dt.datetime(2026, 1, 2, 3, 4, 5, 123456), ((7, "x"),), None, "own") for i in (1, 2, 3)}
    assert bpe.encode_texts(df.select("text"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 3


def test_benchmark_items_in_long_repetitive_texts(spark):
    item = " ".join(["same"] * 20)
    rows = [(1, "same " * 20_000), (2, "same " * 9), (3, f"x {item} y"), (4, None)]
    found = decontaminate.benchmark_overlaps(frame(spark, rows), spark.createDataFrame([(1, item)], "item_id int, text string")).collect()
    assert {(r.doc, r.matched_words, r.first_word, r.last_word) for r in found} == {(1, 20, 0, 19_999), (3, 20, 1, 20)}


def _without_repeats(rows: list[tuple]) -> dict:
    seen, kept = set(), {}
    for doc, text in rows:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        kept[doc] = bytes(b for i, b in enumerate(data) if i not in gone)
    return kept


def test_repeated_bytes_of_changed_copies(spark):
    draw = random.Random(3)
    sources = ["".join(draw.choice("ab c") for _ in range(400)) for _ in range(4)] + ["abc" * 120, "a" * 250]
    rows = []
    for doc in range(150):
        parts = [draw.choice(sources)[draw.randrange(200) :][: draw.randint(20, 300)] for _ in range(draw.randint(1, 4))]
        text = list("".join(parts))
        for _ in range(draw.randint(0, 4)):
            text[draw.randrange(len(text))] = draw.choice("xyz")
        rows.append((doc, "".join(text)))
    assert {r.id: bytes(r.kept) for r in repeats.remove_repeats(frame(spark, rows)).collect()} == _without_repeats(rows)


def test_repeated_bytes(spark):
    rows = documents(5, 30)
    passage = " ".join(f"p{i}" for i in range(60))
    rows += [(100 + i, f"{i} {passage[i:]} {i}") for i in range(12)]
    rows += [(120, "ab" * 200), (121, f"{passage}{passage}"), (122, "x" + "ab" * 60), (123, "é" * 70)]
    assert {r.id: bytes(r.kept) for r in repeats.remove_repeats(frame(spark, rows)).collect()} == _without_repeats(rows)
    own = "".join(chr(200 + i) for i in range(150))
    again = repeats.remove_repeats(frame(spark, [(1, own), (1, own), (None, own)])).collect()
    assert [(r.id, r.n_removed) for r in sorted(again, key=lambda r: r.n_removed)] == [(1, 0), (1, 0), (None, 300)]


def test_only_texts_with_open_runs_are_named_again(monkeypatch):
    draw = random.Random(5)
    texts = ["".join(draw.choice("abcd ") for _ in range(300)) for _ in range(20)]
    batch = pa.RecordBatch.from_pydict({"doc": list(range(20)), "content": [0] * 20, "text": texts})
    sampled = repeats.sampled_names(texts[7].encode())
    starts, lengths, _, names = repeats.runs_of(sampled, repeats.suffix_names(sampled))
    key = pa.RecordBatch.from_pydict({"doc": [7], "start": starts[1:2], "name": names[1:2]})
    bits = bytearray(repeats.SLOTS // 8)
    for chunk in repeats._bit_map(iter([key])):
        for at, part in zip(chunk["chunk"].to_pylist(), chunk["bits"].to_pylist(), strict=True):
            bits[at * repeats.CHUNK : (at + 1) * repeats.CHUNK] = part
    named, name = [], repeats.sampled_names
    monkeypatch.setattr(repeats, "sampled_names", lambda text: named.append(text.decode()) or name(text))
    pieces = pa.Table.from_batches(repeats._pieces(SimpleNamespace(value=bytes(bits)))(iter([batch])))
    assert named == [texts[7]]
    assert set(pieces["doc"].to_pylist()) == {7} and sum(pieces["length"].to_pylist()) == lengths[1]


def test_maps_of_keys_are_built_where_the_keys_lie(spark):
    def task(parts):
        for batch in parts:
            yield pa.RecordBatch.from_pydict({"key": [TaskContext.get().partitionId()] * batch.num_rows})

    shared = repeats._shared_map(spark.range(0, 24, 1, 12).mapInArrow(task, "key long"))
    assert repeats._has(shared, np.arange(12)).all() and not repeats._has(shared, np.arange(12, 99)).any()


def test_repeats_are_settled_where_they_are_found():
    everywhere = SimpleNamespace(value=b"\xff" * (repeats.SLOTS // 8))
    text = "".join(random.Random(7).choices("abcd ", k=300))
    batch = pa.RecordBatch.from_pydict({"doc": [9, 4, 6], "content": [0] * 3, "text": [text, text, text[::-1]]})
    runs = pa.Table.from_batches(repeats._runs(everywhere)(iter([batch])))
    assert {(doc, later) for doc, later in zip(runs["doc"].to_pylist(), runs["later"].to_pylist(), strict=True)} == {(9, True), (4, False), (6, False)}


def test_language_model_learns_word_order(spark):
    draw = random.Random(6)
    follows = {w: draw.sample("abcdefghij", 2) for w in "abcdefghij"}

    def text() -> str:
        words = ["a"]
        while len(words) < 200:
            words.append(draw.choice(follows[words[-1]]))
        return " ".join(words)

    found = language_model.log_probabilities(frame(spark, [*((i, text()) for i in range(600)), (700, None)])).collect()
    held = [r for r in found if r.held_out and r.n_tokens > 1]
    assert len(found) == 601 and sum(r.score for r in held) > 0.8 * sum(r.base_score for r in held)


def test_language_model_sums_to_one():
    model = language_model.Model.start(np.array([5.0, 3, 2]))
    context, target, bias, scale = model.parts
    scores = (context[1] * scale[0] + context[2] * scale[1]) @ target.T + bias
    assert abs(np.exp(scores - model.log_normalisers()[1, 2]).sum() - 1) < 1e-5


def test_pages(spark):
    page = "<body><div>Site name</div><div>Own {0} &amp; <b>w</b>ord</div><div class='cookie-notice'>Ok?</div><form>Find</form></body>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(12)]
    rows += [(20, None, None), (21, "http://a.example/", "<nav>Menu</nav><article><h1>T</h1><p>a<i>b</i> c<p>d<div class=comments>no</div></article><footer>f")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert found == {i: f"Own {i} & word" for i in range(12)} | {20: "", 21: "T ab c d"}


def test_template_is_what_differing_articles_share(spark):
    story = "<p>The first part of a story that many pages copy in full.</p><p>Its second part, which is as long as the first one.</p>"
    copied = "<div>{0} offer</div><div>" + story + "</div>"
    marked = "<article><p>Report number {0} tells of something else, at some length.</p><div>Follow us</div></article>"
    rows = [(i, "http://a.example/", copied.format(i)) for i in range(12)] + [(100 + i, "http://a.example/", marked.format(i)) for i in range(12)]
    found = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = re.sub("<.*?>", " ", story).split()
    assert all(found[i].split() == [str(i), "offer", *text] for i in range(12))
    assert all(found[100 + i] == f"Report number {i} tells of something else, at some length." for i in range(12))


def test_what_several_hosts_print_is_no_template(spark):
    page = "<div>Start Shop {1}</div><article><p>Report {0} of {1} tells of something else, at some length.</p><p>Prices may change.</p></article>"
    bare = "<div>Start Shop {1}</div><p>Report {0} of {1} tells of something else, at some length.</p><p>Prices may change.</p>"
    rows = [(100 * h + i, f"http://{host}.example/{i}", (page if i % 2 else bare).format(i, host)) for h, host in enumerate("abc") for i in range(12)]
    found = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {100 * h + i: f"Report {i} of {host} tells of something else, at some length. Prices may change." for h, host in enumerate("abc") for i in range(12)}


def test_class_names_do_not_remove_articles():
    for name in ("post comments-open", "content has-sidebar", "content no-sidebar", "hentry category-social", "sidebar"):
        assert html_text.main_text(f"<div class='{name}'><p>x</p><article class='{name}'>Text</article></div>") == "Text"
        assert html_text.main_text(f"<main><div class='{name}'><article>Text</article></div></main>") == "Text"
        assert html_text.main_text(f"<div id=a class='{name}'><div>Text</div></div>") == ("" if name == "sidebar" else "Text")
    for name in ("site-footer", "ad", "col main-nav", "comments-area", "cookie-notice", "related_posts"):
        assert html_text.main_text(f"<p>Text<div class='{name}'>no <b>no</div>end") == "Text end"
        assert html_text.main_text(f"<article>Text<div class='{name}'><article>no</article></div>end</article>") == "Text end"
        assert html_text.main_text(f"<main><article>Text</article><div class='{name}'><article>no</article></div></main>") == "Text"
        assert html_text.main_text(f"<article>Text</article><div class='{name}'><article>no</article></div>") == "Text"
    assert html_text.main_text(f"<p class='{'nav_' * 5000}$'>Text") == "Text"


def test_licenses(spark):
    changed = licenses.TEMPLATES["MIT"].replace("free of charge, ", "").replace("Software", "SOFTWARE")
    rows = [(1, f"é {changed} end"), (2, "the License of the work"), (3, None), (4, "Licensed under CC BY-NC 4.0.")]
    found = licenses.license_matches(frame(spark, rows)).collect()
    assert {(r.doc, r.license) for r in found} == {(1, "MIT"), (4, "CC-BY-NC-4.0 notice")}
    assert all(r.coverage > 0.9 for r in found)


def test_license_passages_and_relatives():
    index = licenses.Index(licenses.TEMPLATES)
    found = lambda text: [(m[0], round(m[1], 1)) for m in index.matches(text.encode(), licenses.MIN_COVERAGE)]
    for name in licenses.LICENSE_TEXTS:
        assert found(f"before {licenses.TEMPLATES[name]} after") == [(name, 1.0)]
    for name in ("MIT", "Apache-2.0", "GPL-3", "BSD-3-Clause"):
        words = licenses.TEMPLATES[name].split()
        later = found(" ".join(words[len(words) // 2 :]))
        assert len(later) == 1 and 0.4 <= later[0][1] <= 0.6
    assert [(n, c < 0.5) for n, c in found(licenses.TEMPLATES["MIT"].split(":")[0])] == [("MIT", True)]
    assert found("licensed under the GNU Lesser General Public License, version 3") == [("LGPL-3.0 notice", 1.0)]
    for name in ("BY-SA 4.0", "BY 3.0", "BY-NC-ND 2.5", "BY 4.0"):
        assert found(f"Licensed under CC {name}.") == [(f"CC-{name.replace(' ', '-')} notice", 1.0)]


def test_stand_ins(spark):
    # People, numbers and addresses are made up for the test.
    rows = [(1, "Write to Ann.Lee7@mail.example.com or +1 (555) 010-9999, Mrs Ada Byron."), (2, "ann.lee7@mail.example.com from 10.1.2.3"), (3, None), (4, "No data.")]
    found = {r.row.doc_id: r for r in surrogates.with_surrogates(frame(spark, rows), "k").collect()}
    address = re.search(r"\S+@\S+\.example\.com", found[1].safe_text)[0]
    assert address != "Ann.Lee7@mail.example.com" and address.lower() == found[2].safe_text.split()[0].lower()
    assert re.fullmatch(r"Write to \S+ or \+1 \(\d{3}\) \d{3}-\d{4}, Mrs \w+ \w+\.", found[1].safe_text) and "Ada" not in found[1].safe_text
    assert [found[i].n_replaced for i in (1, 2, 3, 4)] == [3, 2, 0, 0] and found[3].safe_text is None and found[4].safe_text == "No data."


def test_more_short_names_than_stand_ins_of_their_length(spark):
    # Names are made up for the test.
    names = [a.upper() + b for a in "abcdefghijklmnop" for b in "abcdefghijklmnopqrstuvwxy"]
    assigned = surrogates.assign_stand_ins(spark.createDataFrame([(n,) for n in names], "value string"), "k").collect()
    drawn = {r.surrogate for r in assigned}
    assert len(assigned) == len(drawn) == len(names) == 400 and not drawn & set(names)


def test_mentions_of_one_person_match(spark):
    # People and numbers are made up for the test.
    rows = [(1, "Mr John Smith came. John Smith said: Smith's car. Mr Smith left, Smithson stayed."), (2, "Dr Jane Roe, (017) 555-7713 or 555-010-7713."), (3, "Smith (2019) 45 123-130, 01/02/2020 10:30.")]
    result = surrogates.with_surrogates(frame(spark, rows), "k").collect()
    found = {r.row.doc_id: r.safe_text for r in result}
    assert {r.row.doc_id: r.n_replaced for r in result} == {1: 5, 2: 3, 3: 0}
    given, family = re.match(r"Mr (\w+) (\w+) came", found[1]).groups()
    assert given != "John" and family != "Smith"
    assert found[1] == f"Mr {given} {family} came. {given} {family} said: {family}'s car. Mr {family} left, Smithson stayed."
    assert re.fullmatch(r"Dr \w+ \w+, \(\d{3}\) \d{3}-\d{4} or \d{3}-\d{3}-\d{4}\.", found[2])
    assert not re.search("Jane|Roe|7713", found[2]) and found[3] == rows[2][1]
