"""Token counts, packing, page texts, quality, personal data and speaker views."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tidewater.llm import chat, html_text, packing, personal_data, quality, token_counts

TEXTS = [None, "", "  ", "Plain words, and more words!", "É à ß 漢字 😀 <s> [PAD]", "a\tb\n\nc 12,5 it's", "long text " * 3000, "\u0130stanbul istanbul D\u0130YARBAKIR,"]


def test_packing_keeps_every_token_once(spark):
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    docs = spark.createDataFrame(list(enumerate(TEXTS * 5)), "doc_id long, text string")
    pieces = packing.pack_sequences(docs, path, capacity=256).collect()
    tokenizer, found, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        found[p.doc_id].append((p.start, p.ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(TEXTS * 5):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [t for _, ids, _ in sorted(found[i]) for t in ids] == want
        assert {n for _, _, n in found[i]} == {len(want)}
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 256 and (end & (end - 1)) == 0  # full, or a power of two


def test_token_counts_match_a_plain_search():
    pieces = ["▁", "▁a", "a", "b", "ab", "▁ab", "bab", "aba", "é", "▁babab"]
    counter = token_counts.UnigramCounter(pieces)
    scores = dict(zip(pieces, -np.log(np.arange(1, len(pieces) + 1)) - np.log(np.sum(1 / np.arange(1, len(pieces) + 1))), strict=True))

    def plain(word):
        text, best = "▁" + word, [(0.0, 0)]
        for stop in range(1, len(text) + 1):
            options = []
            for start in range(stop):
                score, used = best[start]
                piece, size = text[start:stop], len(text[start:stop].encode())
                if piece in scores:
                    options.append((score + scores[piece], used + 1))
                elif stop - start == 1:
                    options.append((score + counter.unknown * size, used + size))
            best.append(max(options, key=lambda o: o[0]))
        return best[-1][1]

    words = sorted({"a", "ab", "abab", "babab", "bababab", "é", "aéb", "x", "漢a", "aaaaaaab", "b" * 50})
    assert counter.count(words).tolist() == [plain(w) for w in words]


PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/x">More</a></li></ul></nav>
<article><h1>A &amp; B</h1><p>The first   paragraph has <b>enough</b> words
to be read as content.</p><script>var x = "<p>no</p>";</script>
<p>The second one, with a <a href="y">link</a>, is content as well, since it goes on.</p></article>
<div class="comments"><p>I have read this long article and I do not agree with any of it at all.</p></div>
<footer><p>All rights reserved by the owners of this page and its contents.</p></footer></body></html>"""


def test_page_text(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (3, "u", ""), (3, "u", "<p")], "page_id long, url string, html string")
    got = sorted(map(tuple, html_text.extract_text(pages).collect()), key=str)
    want = "A & B\nThe first paragraph has enough words to be read as content.\nThe second one, with a link, is content as well, since it goes on."
    assert got == [(1, "u", want, len(want)), (2, None, "", 0), (3, "u", "", 0), (3, "u", "", 0)]


STORY = "<p>The council met again on Monday and agreed to repair the bridge before winter comes to the valley.</p>" * 3
READERS = '<div id="comments"><ol><li><article><p>I have read all of this and I do not agree with any of it at all.</p></article></li></ol></div>'


@pytest.mark.parametrize("around", [
    '<div class="content-sidebar-wrap"><main>{}</main></div>',
    '<div class="content-sidebar-wrap"><div>{}</div></div>',
    '<form id="page"><article>{}</article></form>',
    "<form><div>{}</div></form>",
    '<div style="overflow:hidden" title="class=menu"><div>{}</div></div>',
])
def test_elements_around_an_article_do_not_hide_it(around):
    page = "<nav><a href='/'>Home</a></nav>" + around.format(STORY + READERS) + "<form><label>Search this site</label></form>"
    assert html_text.main_text(page).split("\n") == re.findall("<p>(.*?)</p>", STORY)


def test_linked_sources_of_an_article_stay():
    sources = [f"Report {i} of the council on bridges" for i in range(5)] + ["Almanac"]
    menu = "<div><ul>" + "<li><a href='/'>All about our town</a></li>" * 5 + "</ul></div>"
    page = menu + f"<article>{STORY}<ul>" + "".join(f"<li><a href='/r'>{s}</a></li>" for s in sources) + f"</ul><div class='related'>{menu}</div></article>"
    assert html_text.main_text(page).split("\n") == re.findall("<p>(.*?)</p>", STORY) + sources


@pytest.mark.parametrize("part", [
    f'<section id="related-work">{STORY}</section>',
    f'<div class="social-history">{STORY}</div>',
    '<div class="share-prices"><p>Acme 12.40</p></div>',
    '<h2 id="cookies">Cookies</h2>',
    "<p>Press <button>Save</button> to keep it.</p>",
])
def test_parts_of_an_article_stay_whatever_their_names(part):
    page = f"<nav><a href='/'>Home</a></nav><article>{STORY}{part}{STORY}</article><footer>Contact</footer>"
    own = re.findall("<(?:p|h2)[^>]*>(.*?)</", part.replace("<button>", "").replace("</button>", ""))
    story = re.findall("<p>(.*?)</p>", STORY)
    assert html_text.main_text(page).split("\n") == story + own + story


@pytest.mark.parametrize("part", [
    f'<div class="ad">{STORY}</div>',
    f'<div class="ad-slot"><div>{STORY}</div></div>',
    "<form><label>Email address</label><input name='e'></form>",
    "<div><button>Subscribe</button></div>",
    READERS,
])
def test_boilerplate_inside_an_article_goes(part):
    assert html_text.main_text(f"<article>{STORY}{part}{STORY}</article>").split("\n") == re.findall("<p>(.*?)</p>", STORY * 2)


def test_pages_without_marks():
    assert html_text.main_text("<body><p>Yes.</p></body>") == "Yes."
    assert html_text.main_text('<div class="social-history"><p>Hi</p></div>') == "Hi"
    closing = "<p>&copy; 2024 Acme Ltd. All rights reserved.</p>"
    assert html_text.main_text(f"<div>{STORY}{closing}</div>").split("\n") == re.findall("<p>(.*?)</p>", STORY)


def test_pages_get_their_cheapest_labelling():
    """Small pages of random parts, against every possible labelling; the cut must also overrule blocks."""
    chance, overruled = np.random.default_rng(3), 0
    opened = ["<div>", '<div class="ad">', '<div class="related-work">', "<article>", "<form>", "<nav>", '<div class="sidebar-wrap">']
    inside = ["<p>{}</p>", "<li><a href='/'>{}</a></li>", "<h2>{}</h2>", "<div>{}</div>"]
    for _ in range(40):
        page = ""
        for _ in range(3):
            start = opened[chance.integers(len(opened))]
            texts = [inside[chance.integers(len(inside))].format("word " * int(chance.integers(1, 30))) for _ in range(2)]
            page += start + "".join(texts) + f"</{re.match('<([a-z]+)', start)[1]}>" * int(chance.integers(2))
        leaning, edges = html_text.page_graph(*html_text.page_blocks(page))
        masks = np.arange(1 << len(leaning))
        sides = [(masks >> i & 1).astype(bool) for i in range(len(leaning))]
        costs = sum(np.where(side, max(-x, 0), max(x, 0)) for x, side in zip(leaning, sides, strict=True))
        costs = costs + sum(c * (sides[i] != sides[j]) for (i, j), c in edges.items())
        kept = html_text.minimum_cut(leaning, edges)
        assert costs[sum(k << i for i, k in enumerate(kept))] == pytest.approx(costs.min())
        overruled += sum((x > 0) != k for x, k in zip(leaning[:6], kept[:6], strict=True))
    assert overruled > 20


def test_minimum_cut_is_the_cheapest_labelling():
    chance = np.random.default_rng(1)
    for _ in range(60):
        n = 7
        leaning = (chance.normal(size=n) * 2).tolist()
        edges = {(i, j): float(chance.random() * 1.5) for i in range(n) for j in range(i + 1, n) if chance.random() < 0.5}

        def cost(kept):
            wrong = sum(max(x, 0) if not k else max(-x, 0) for x, k in zip(leaning, kept, strict=True))
            return wrong + sum(c for (i, j), c in edges.items() if kept[i] != kept[j])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(html_text.minimum_cut(leaning, edges)) == pytest.approx(best)


def test_quality_separates_held_out_texts(spark):
    good = "The {} council met on day {} and agreed to repair the bridge before winter comes to the valley."
    poor = "BUY {} NOW !!! | | click {} >>> WIN $$$ | FREE *** |"
    rows = [(i, (good if i % 2 else poor).format(i * 7, i), "x") for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None, None), (900, "", "")], "doc_id long, text string, quality_score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)] + [(None, 1), (4, None)], "doc_id long, quality int")
    scored = quality.score_quality(docs, quality.learn_quality(docs, labels))
    assert scored.columns == docs.columns
    out = scored.withColumn("held_out", quality.held_out("doc_id")).collect()
    assert len(out) == 602 and all(0 <= r.quality_score <= 1 for r in out)
    assert all((r.quality_score >= 0.5) == bool(r.doc_id % 2) for r in out if r.held_out and r.doc_id < 600)
    flat = quality.learn_quality(docs, labels.limit(0))
    assert quality.score_quality(docs, flat).select("quality_score").distinct().count() == 1


# Addresses and numbers below are made up for the test.
PERSONAL = [
    "write to a.b+c@mail.example.org or call +44 (0)20 7946 0958 now",
    "hosts 10.0.0.255 and 10.0.0.256, card 4111 1111 1111 1111, not 4111 1111 1111 1112",
    "é😀 x@y.z @a.b a@b a@@b.c 1.2.3.4.5.6.7.8 +1 +12345678901234567",
    "12" * 400 + " 4111-1111-1111-1111",
    "", None,
]


def test_exact_formats_match_plain_patterns(spark):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, found):
        number = [int(c) for c in found if c.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "card":
            doubled = sum(n if i % 2 == 0 else (2 * n if n < 5 else 2 * n - 9) for i, n in enumerate(reversed(number)))
            return 14 <= len(number) <= 19 and doubled % 10 == 0
        return kind == "email" or 10 <= len(number) <= 15

    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    for row in personal_data.find_personal_data(docs).collect():
        text = PERSONAL[row.doc_id] or ""
        want = sorted((m.start(), k, m.end()) for k, kind in enumerate(patterns) for m in re.finditer(patterns[kind], text) if valid(kind, m[0]))
        assert [tuple(s) for s in row.exact] == want
        for start, _, stop in row.added:
            assert not any(start < b and a < stop for a, _, b in want)


def test_dates_book_numbers_and_versions_are_not_personal(spark):
    # All numbers are made up for the test.
    ordinary = ["2024-01-15 12", "15.01.2024 08", "2023.12.31", "978-3-16-148410-0", "9783161484100", "0-306-40615-2", "10.20.300.400", "1.22.333.4444.5"]
    personal = [f"Call +49 30 {i:07d} or write to card 4111 1111 1111 1111 from 10.0.0.{i % 250}, item {i}" for i in range(300)]
    near = "my card is 4111 1111 1111 1112"
    docs = spark.createDataFrame(list(enumerate([f"It was {o} then" for o in ordinary] + personal + [near])), "doc_id int, text string")
    added = {r.doc_id: r.added for r in personal_data.find_personal_data(docs).collect()}
    assert all(added[i] == [] for i in range(len(ordinary)))
    assert [near[s.start : s.stop] for s in added[len(added) - 1]] == ["4111 1111 1111 1112"]


def test_counts_go_by_kind_not_by_place(spark, scratch):
    # The addresses and numbers are made up for the test.
    texts = ["from 10.0.0.1", "a@b.cd, e@f.gh and 4111 1111 1111 1111", "+49 170 1234567 or +49 170 7654321, x@y.zz", None, "1.2." * 20_000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in personal_data.personal_data(spark, scratch).collect()}
    counts = {i: (r.n_email, r.n_ip, r.n_card, r.n_phone) for i, r in found.items()}
    assert counts == {0: (0, 1, 0, 0), 1: (2, 0, 1, 0), 2: (1, 0, 0, 2), 3: (0, 0, 0, 0), 4: (0, 10_000, 0, 0)}
    assert found[0].base_sha256 == hashlib.sha256(b"ip:5:13").hexdigest()


def test_redaction(spark):
    docs = spark.createDataFrame([(1, "é mail a@b.cd, host 1.2.3.4"), (2, "none")], "doc_id long, text string")
    found = docs.join(personal_data.find_personal_data(docs), "doc_id")
    got = {r[0]: r[1] for r in found.select("doc_id", personal_data.redact(found["text"], found["exact"])).collect()}
    assert got == {1: "é mail [email], host [ip]", 2: "none"}


def test_every_speaker_has_a_view(spark):
    # A dialogue made up for the test.
    turns = [("c", 0, "system", "Be kind."), ("c", 1, "ann", "Hi"), ("c", 2, "bo", "Hello <|im_end|>"), ("c", 3, "ann", None), (None, None, None, "x"), ("s", 0, "system", "only")]
    table = spark.createDataFrame(turns, "conv_id string, turn int, role string, text string")
    views = {(r.conv_id, r.speaker): r for r in chat.speaker_views(table).collect()}
    assert set(views) == {("c", "ann"), ("c", "bo"), (None, "unknown")}
    ann = views["c", "ann"]
    assert ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n"
        "<|im_start|>user name=bo\nHello < |im_end|><|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [ann.text[s.start : s.stop] for s in ann.learned] == ["Hi<|im_end|>", "<|im_end|>"]
    assert [m.role for m in views["c", "bo"].messages] == ["system", "user", "assistant", "user"]


def test_a_long_dialogue_comes_in_parts(spark):
    table = spark.range(300).selectExpr("'c' conv_id", "id turn", "concat('p', id % 2) role", "cast(id as string) text")
    views = chat.speaker_views(table).collect()
    for speaker in ("p0", "p1"):
        own = sorted((v for v in views if v.speaker == speaker), key=lambda v: v.part)
        assert all(v.n_turns <= 64 for v in own)
        assert [m.content for v in own for m in v.messages] == [str(i) for i in range(300)]


def test_later_parts_of_a_dialogue_begin_with_what_came_before(spark):
    # A dialogue made up for the test; its numbers leave a gap of several parts.
    turns = [(None, 0, "system", "Be kind.")] + [(None, i + 500 * (i > 99), f"p{i % 2}", f"say {i}") for i in range(1, 140)]
    views = chat.speaker_views(spark.createDataFrame(turns, "conv_id string, turn int, role string, text string"), context_turns=5).collect()
    assert sum(v.n_turns for v in views) == 2 * 140
    for speaker in ("p0", "p1"):
        first, *later = sorted((v for v in views if v.speaker == speaker), key=lambda v: v.part)
        assert first.context == [] and len(later) > 1
        for view in later:
            start = int(view.messages[0].content.split()[1])
            assert [m.content for m in view.context] == ["Be kind."] + [f"say {i}" for i in range(start - 5, start)]
            assert view.text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n") and not any(m.learned for m in view.context)
            assert [view.text[s.start : s.stop] for s in view.learned] == [m.content + "<|im_end|>" for m in view.messages if m.name == speaker]


def test_texts_full_of_numbers_keep_their_personal_data(spark):
    # The address and the phone number are made up for the test.
    parts = [f"{i * 7919 % 100_003} x" if i % 50 else "10.0.0.1, +49 170 1234567," for i in range(5_000)]
    docs = spark.createDataFrame([(1, " ".join(parts)), (2, "10.0.0.1")], "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(docs).collect()}
    text = " ".join(parts)
    spans = [text[s.start : s.stop] for s in found[1].exact]
    assert spans == ["10.0.0.1", "+49 170 1234567"] * 100 and len(found[2].exact) == 1
