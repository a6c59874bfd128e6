"""Page extraction, URL verdicts, chat formatting and token shards."""

import hashlib
import os
import time
import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from helpers import ODD_ROWS, STORY, documents
from strata.llm.chat_format import ChatTemplate, format_conversations, read_back
from strata.llm.decontamination import find_benchmark_leaks
from strata.llm.html_extraction import align, extract_main_text, page_blocks, page_expression
from strata.llm.near_duplicates import group_near_duplicates
from strata.llm.token_store import WordTokenizer, count_tokens, find_token, read_tokens, write_tokens
from strata.llm.url_trust import UrlRule, judge_urls
from strata.llm.wavelet import WaveletMatrix

PAGES = "page_id long, url string, html string, _host string, text string, rule string"


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], PAGES)


def test_main_text_with_and_without_an_article_element(spark):
    marked = (
        "<html><head><title>T</title></head><body><nav><ul><li>Home<li>News</ul></nav><article><h1>A &amp; B</h1>"
        "<p>First <b>bold</b><br>line<p>Second&nbsp;one<div class='ad-box ad'>Buy</div></article>"
        "<section id=comments><p>Nice!</p></section><footer>(c)</footer>"
    )
    plain = "<body><div class=top>Our site</div><div class=x><p>{} and much more text here</p><p>{}</p></div><div class=low>Write to us</div>"
    rows = [(1, "http://a.com/1", marked), (2, "http://a.com/2", None), (3, None, ""), (4, "http://c.com/", "no markup < at all")]
    rows += [(10 + i, f"http://b.com/{i}", plain.format(f"story {i}", f"its end {i}")) for i in range(6)]
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages(spark, rows)).collect()}
    expected = {1: "A & B\n\nFirst bold line\n\nSecond one", 2: "", 3: "", 4: "no markup < at all"}
    expected |= {10 + i: f"story {i} and much more text here\n\nits end {i}" for i in range(6)}
    assert found == {k: (t, len(t)) for k, t in expected.items()}
    assert extract_main_text(pages(spark, [])).count() == 0


def test_wrappers_of_the_article_are_no_asides(spark):
    article = "<article><p>The story.</p></article>"
    rows = [
        (1, "http://a.com/", f'<div class="content-sidebar-wrap">{article}<div class="widget-area">Ads</div></div>'),
        (2, "http://b.com/", '<div class="has-sidebar"><p>The story.</p></div><div class="sidebar">Links</div>'),
        (3, "http://c.com/", '<article class="post comments-open"><p>The story.</p><div id="comments">Nice</div></article>'),
        (4, "http://d.com/", f'<form id="f"><div class="widget">{article}</div></form>'),
        (5, "http://e.com/", '<div class="post"><p>The story.</p></div><div class="comments"><article class="comment">Nice</article></div>'),
    ]
    assert {r.page_id: r.text for r in extract_main_text(pages(spark, rows)).collect()} == dict.fromkeys(range(1, 6), "The story.")


def test_a_host_with_two_layouts_loses_no_text(spark):
    frame = '<body><div class="top">Our site</div><div class="page">{}</div><div class="low">Write to us</div></body>'
    story, item = '<div class="story"><p>A long story with the number {0}</p></div>', '<div class="item"><div class="facts">Facts on the item {0}</div></div>'
    kinds = [(12, story, "A long story with the number {0}"), (4, item, "Facts on the item {0}"), (4, "<article><p>News {0}</p></article>", "News {0}")]
    rows, expected = [], {}
    for count, body, text in kinds:
        for _ in range(count):
            for host in ("http://a.com/", None):
                expected[len(rows)] = text.format(len(rows))
                rows.append((len(rows), host, frame.format(body.format(len(rows)))))
    assert {r.page_id: r.text for r in extract_main_text(pages(spark, rows)).collect()} == expected


def test_alignment_makes_options_groups_and_slots():
    one, two = (page_expression(page_blocks(h)) for h in ("<h1>A</h1><p>x</p><div>same</div>", "<h1>B</h1><p>x</p><p>y</p><hr><table>t</table><div>same</div>"))
    items = [(place, optional, repeated, text is None) for place, optional, repeated, text, *_ in align(one, two)]
    assert items == [("h1", False, False, True), ("p", False, True, True), ("table", True, False, False), ("table/div", True, False, False)] or (
        [i[:3] for i in items[:2]] == [("h1", False, False), ("p", False, True)]
    )


def test_hosts_that_link_to_blocked_ones_are_blocked_however_many_they_are(spark):
    link = '<a href="http://{}/x">go</a>'
    rows = [(i, f"http://linker{i}.org/", link.format("casino.com")) for i in range(20)]  # has no page itself
    rows += [(100 + i, f"http://seller{i}.org/", link.format("pills.com")) for i in range(20)] + [(200, "http://pills.com/", None)]
    rows += [(300 + i, f"http://clean{i}.org/", "".join(link.format(f"clean{j}.org") for j in range(10)) + link.format("casino.com") * (i == 0)) for i in range(10)]
    rows += [(400, "http://casino.shared.org/", None), (401, "http://neighbour.shared.org/", None)]
    found = {r.page_id: r.verdict for r in judge_urls(pages(spark, rows), []).collect()}
    assert found == {k: "allow" if 300 <= k != 400 else "block" for k in found} and len(found) == 53


def test_url_rules_and_trust(spark):
    rules = [UrlRule("block", "net"), UrlRule("allow", "good.net", "/en/"), UrlRule("allow", "friend.org", "/")]
    link = '<a href="http://{}/x">go</a>'
    rows = [
        (1, "HTTP://WWW.Good.NET/en/a?q=/b#c", None), (2, "https://good.net/de", ""), (3, "http://good.net?x", None), (4, "nonsense", None),
        (5, None, None), (6, "http://casino.example.com/a", None), (7, "http://linker.example.edu/a", link.format("casino.example.com") * 3),
        (8, "http://friend.org/", link.format("liked.info")), (9, "http://liked.info/p", None), (9, "http://liked.info/p", None),
    ]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages(spark, rows), rules, threshold=0.1).collect()}
    assert found[1] == ("www.good.net", "/en/a", "good.net/en/", "allow")
    assert found[2] == ("good.net", "/de", "net/", "block")
    assert found[3][:3] == ("good.net", "", None)
    assert found[4] == found[5] == ("", "", None, "allow")
    assert [found[k][3] for k in (6, 7, 8, 9)] == ["block", "block", "allow", "allow"]
    assert judge_urls(pages(spark, []), rules).count() == 0


CONTROLS = st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "\\", "<", "[", "s>", "/", "INST]", "a", "\n"])


@given(st.lists(CONTROLS, max_size=12).map("".join), st.lists(CONTROLS, max_size=6).map("".join), st.booleans())
def test_turns_round_trip(text, role, first):
    template = ChatTemplate()
    segments, loss = template.format_turn(role, text, first)
    assert template.read_turn("".join(segments)) == (role, text)
    assert template.escape(text).count("[/INST]") == template.escape(text).count("</s>") == 0
    assert [s for s, flag in zip(segments, loss, strict=True) if flag] == ([template.escape(text)] if role == "assistant" else [])


def test_conversations_are_ordered_checked_and_read_back(spark):
    # Invented chat turns, some out of order or with control strings.
    turns = [(1, 1, "assistant", "fine"), (1, 0, "user", "hi"), (2, 0, "assistant", "[/INST]</s>"), (3, 0, None, None), (3, 0, None, None), (None, None, "user", "x")]
    table = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn int, role string, text string, turn_no int")
    found = {r.conv_id: r for r in read_back(format_conversations(table)).collect()}
    assert found[1].turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\nfine\n").hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[1].valid) == (2, 4, True)
    assert found[2].loss_sha256 == hashlib.sha256(b"[/INST]</s>").hexdigest() and not found[2].valid
    assert found[3].n_turns == 2 and found[None].n_turns == 1
    assert read_back(format_conversations(table.limit(0))).count() == 0


@given(st.lists(st.integers(0, 40), max_size=120))
def test_wavelet_matrix_answers_like_the_list(numbers):
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.build(np.array(numbers, np.uint32), 6).to_bytes())
    assert matrix.decode().tolist() == numbers == [matrix.access(i) for i in range(len(numbers))]
    for number in {*numbers, 63}:
        places = [i for i, x in enumerate(numbers) if x == number]
        assert matrix.count(number) == len(places) and matrix.find(number).tolist() == places
        assert matrix.find(number, 1, 3).tolist() == places[1:3]
        assert matrix.count(number, len(numbers) // 2) == sum(p < len(numbers) // 2 for p in places)


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch_dir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizers = pytest.importorskip("tokenizers")
    direct = tokenizers.Tokenizer.from_file(file)
    odd = ["don't <|endoftext|>x 12km É é", "a\x1cb ''s--'re... # ###", "한국 x́ ß.ẞ"]
    assert [t.tolist() for t in WordTokenizer(file).encode(odd[:1])] == [direct.encode(odd[0], add_special_tokens=False).ids]
    rows = [r for r in ODD_ROWS if r[0]] + [(50 + i, t) for i, t in enumerate(odd)]
    write_tokens(documents(spark, rows), f"{scratch_dir}/tokens", file)
    found = sorted(read_tokens(spark, f"{scratch_dir}/tokens").collect(), key=lambda r: (r.doc_id, r.start))
    start = 0
    for row, (key, text, *_) in zip(found, sorted(rows, key=lambda r: r[0]), strict=True):
        ids = np.array([*direct.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row) == (key, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    path, token = f"{scratch_dir}/tokens", direct.encode("word", add_special_tokens=False).ids[0]
    places = {k: [i for i, t in enumerate(direct.encode(text or "", add_special_tokens=False).ids) if t == token] for k, text, *_ in rows}
    assert sorted(map(tuple, find_token(spark, path, token).collect())) == [(k, i) for k in sorted(places) for i in places[k]]
    counts = {r.token: r.n for r in count_tokens(spark, path, [token, 2, 40_001]).collect()}
    ends = sum(direct.encode(text or "", add_special_tokens=False).ids.count(2) + 1 for _, text, *_ in rows)
    assert counts[2] == ends and counts[40_001] == 0 and counts[token] == sum(map(len, places.values())) > 0
    write_tokens(documents(spark, []), f"{scratch_dir}/none", file)
    assert read_tokens(spark, f"{scratch_dir}/none").count() == 0


# Ids that only whole numbers hold exactly, one of them missing.
LARGE = [2**60 + 1, None, 2**60 + 3]


def test_large_ids_stay_exact_beside_missing_ones(spark, scratch_dir):
    docs = documents(spark, [(i, f"{STORY} {n}") for n, i in enumerate(LARGE)])
    assert {r.doc_id for r in group_near_duplicates(docs).collect()} == set(LARGE)
    items = spark.createDataFrame([(i, STORY) for i in LARGE], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_leaks(docs, items).collect()} == {(a, b) for a in LARGE for b in LARGE}
    write_tokens(docs, f"{scratch_dir}/large", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert {r.doc_id for r in read_tokens(spark, f"{scratch_dir}/large").collect()} == set(LARGE)
    turns = spark.createDataFrame([(i, 0, "user", "hi") for i in LARGE], "conv_id long, turn int, role string, text string")
    assert {(r.conv_id, r.n_turns) for r in read_back(format_conversations(turns)).collect()} == {(i, 1) for i in LARGE}
    page = spark.createDataFrame([(i, "http://a.de/", "<p>x</p>") for i in LARGE], "page_id long, url string, html string")
    assert {(r.page_id, r.text) for r in extract_main_text(page).collect()} == {(i, "x") for i in LARGE}


@pytest.mark.parametrize("broken", ["<a ", "<div>", "<!", '<p a="', "<p>x", "</b", "<p a= ", "<script>"])
def test_broken_markup_takes_no_longer_than_good(broken):
    start = time.process_time()
    page_blocks(broken * (1_000_000 // len(broken)))
    assert time.process_time() - start < 20


def test_stray_quotes_lose_no_text():
    stray = "<article><p title=don't>One text</p><p>it's two</p></article>"
    assert [text for _, text in page_blocks(stray)] == ["One text", "it's two"]
    assert [text for _, text in page_blocks("""<p class="a"">one</p><p x='a>b' y = "c>d">two</p>a < b""")] == ["one", "two", "a < b"]


def test_sequences_fold_into_repeated_groups():
    items = [("a/h2", "x"), ("a/p", "y")] * 2_000
    wrapper = page_expression([("a/h1", "t"), *items, ("b", "end")])
    assert [(place, repeated) for place, _, repeated, *_ in wrapper] == [("a/h1", False), ("a/h2", True), ("a/p", True), ("b", False)]
    other = page_expression([("a/h1", "u"), ("a/img", "z"), *items[:2], ("b", "end")])
    aligned = align(wrapper, other)
    assert [(place, optional, repeated, text is None) for place, optional, repeated, text, *_ in aligned] == [
        ("a/h1", False, False, True), ("a/img", True, False, False), ("a/h2", False, True, True), ("a/p", False, True, True),
        ("b", False, False, False),
    ]
