"""Language, page text, chat and token operators on small made-up rows."""

import html
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import chat, html_text, jobs, language, tokens


def test_languages_are_told_apart_on_held_out_documents(spark):
    rng = random.Random(4)
    parts = {"aa": ["the", "ing", "tion", "and"], "bb": ["sch", "ung", "ein", "über"], "cc": ["да", "нет", "как"]}
    rows = [(i, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(20)), k) for i in range(400) for k in [rng.choice(list(parts))]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 .. 4", "aa"), (902, "the thing", None), (None, "einung", "bb")], "doc_id bigint, text string, lang string")
    model = language.train_language_model(docs)
    found = {r.doc_id: r for r in language.languages(docs, model).collect()}
    assert model.languages == ("aa", "bb", "cc") and (model.weights == 0).mean() > 0.5
    assert sum(found[i].lang_pred == k for i, _, k in rows if found[i].held_out) > 0.98 * sum(found[i].held_out for i, *_ in rows)
    assert all(0 <= r.score <= 1 for r in found.values()) and {found[900].lang_pred, found[901].lang_pred} == {"und"}
    untaught = language.train_language_model(docs.limit(0))
    assert {r.lang_pred for r in language.languages(docs, untaught).collect()} == {"und"}


def test_counts_do_not_depend_on_slices(monkeypatch):
    for text in ("Ein überaus langer Text İ " * 40, "a", "ab", "abc"):
        whole = language.ngrams(text)
        for size in (1, 2, 3, 100):
            with monkeypatch.context() as patch:
                patch.setattr(language, "CHARS_AT_ONCE", size)
                assert [x.tolist() for x in language.ngrams(text)] == [x.tolist() for x in whole]
        n = len(text.lower())
        assert whole[1].sum() == n + max(0, n - 1) + max(0, n - 2)


def test_probabilities_match_a_plain_count_of_ngrams():
    text = "Ein Text, 2 Zeilen\nÜber İ \U0001F600!"
    plain = "".join(c if ord(c) > 127 or c.isalpha() else " " for c in text.lower())
    counts = Counter()
    for at, n in itertools.product(range(len(plain)), range(3)):
        if at + n < len(plain):
            value = ord(plain[at]) * 2654435761 % 2**32
            for k in range(1, n + 1):
                value = (value * 2246822519 + ord(plain[at + k]) * 3266489917 + k) % 2**32
            counts[value >> 32 - language.FEATURE_BITS] += 1
    assert dict(zip(*map(np.ndarray.tolist, language.ngrams(text)))) == counts
    rng = np.random.default_rng(1)
    model = language.LanguageModel(("a", "b", "c"), rng.normal(0, 1, (3, 1 << language.FEATURE_BITS)), rng.random(1 << language.FEATURE_BITS) + 1, 0.7)
    values = {f: (1 + math.log(n)) * model.idf[f] for f, n in counts.items()}
    length = math.sqrt(sum(v * v for v in values.values()))
    odds = [math.exp(sum(w[f] * v for f, v in values.items()) / length / 0.7) for w in model.weights]
    assert np.allclose(model.probabilities(text), [o / sum(odds) for o in odds])


def test_extra_columns_with_clashing_names_are_ignored(spark):
    names = ["held_out", "lang_pred", "score", "found", "chosen", "of", "share", "label"]
    docs = spark.createDataFrame([(i, "one text" if i % 2 else "другой текст", "en" if i % 2 else "ru", *names) for i in range(200)],
                                 ["doc_id", "text", "lang", *names])
    found = language.languages(docs, language.train_language_model(docs))
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    assert {(r.doc_id % 2, r.lang_pred) for r in found.collect()} == {(0, "ru"), (1, "en")}
    names = ["turns", "segments", "fault", "found", "formatted"]
    turns = spark.createDataFrame([(1, 0, "user", "a", *names), (1, 1, "assistant", "b", *names)], ["conv_id", "turn", "role", "text", *names])
    assert [(r.n_turns, r.loss_chars) for r in jobs.conversation_digests(turns).collect()] == [(2, 1)]


PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body class="with-sidebar"><header>Site</header><nav><ul><li>Home</li></ul></nav><div class="ad-box">Buy</div>
<div class="post-{n}"><h1>A &amp; B</h1><p>one <b>t</b>wo<br>three &lt;x&gt;<p>a < b<!-- no --></p><div class="comments"><p>first!</p></div></div>
<div class="more">{more}</div><footer>&copy; me</footer></body></html>"""


def test_pages_use_the_container_their_host_agrees_on(spark):
    long = "other words " * 30
    pages = [(i, f"http://h.example/{i}", PAGE.format(n=i, more="x" if i else long), "x") for i in range(5)]
    pages += [(10, None, None, "x"), (11, "", "", "x"), (12, "http://k.example", "<p>loose <b>text", "x"), (13, "http://k.example", "<!-- <script>", "x")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string, host string")
    found = {r.page_id: r for r in html_text.extract_pages(table).collect()}
    assert {found[i].text for i in range(5)} == {"A & B one two three <x> a < b"}
    assert [found[i].text for i in (10, 11, 12, 13)] == ["", "", "loose text", ""] and found[12].n_chars == 10
    assert html_text.extract_pages(table.limit(0)).count() == 0


@pytest.mark.parametrize("page, text", [
    ("<article><h1>Title</h1><p>Lead</p><div class='body'>{long}</div></article>", "Title Lead {long}"),
    ("<section class='one'><p>{long}</p></section><section class='two'><p>second part</p></section>", "{long} second part"),
    ("<div class='post'><h1>Title</h1><div class='body'>{long}</div></div>", "Title {long}"),
    ("<article id='a'><p>{long}</p></article><article id='b'><p>other</p></article>loose", "{long} other"),
    ("<div class='text'><p>{long}</p></div><article class='teaser'><p>other</p></article>", "{long} other"),
])
def test_text_beside_the_largest_container_stays(spark, page, text):
    longs = [f"{word} words of text {word}" for word in ("many", "more", "some")]
    table = spark.createDataFrame([(i, "http://h.example/", page.format(long=long)) for i, long in enumerate(longs)], "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in html_text.extract_pages(table).collect()} == {i: text.format(long=long) for i, long in enumerate(longs)}


@pytest.mark.parametrize("page, text", [
    ("<div class='content has-sidebar'><article><p>the article</p></article></div>", "the article"),
    ("<nav>a long list of links</nav><div class='sidebar-layout'><article>the article</article></div>", "the article"),
    ("<form id='search'><div class='sidebar'>x</div><div><p>the page</p></div></form>", "the page"),
    ("<article><header class='entry-header'><h1>Title</h1></header><p>the article</p></article>", "Title the article"),
    ("<article><h2 id='search-engines'>Search engines</h2><p>the article</p></article>", "Search engines the article"),
    ("<div class='site-header'>Site</div><ul class='menu'><li><ul><li>a</li></ul></li><li>b</li></ul><p>the article <span class='ad'><span>c</span>d</span></p>", "the article"),
    ("<div class='ad'>much longer than the article</div><article>short</article><footer>end</footer>", "short"),
])
def test_only_elements_beside_the_article_are_set_aside(page, text):
    assert html_text.main_text(page) == text


LONG = "<p>" + "many words of a comment " * 20 + "</p>"


@pytest.mark.parametrize("page, text", [
    ("<article><h1>Title</h1><p>the article</p><section class='comments'>{long}</section></article>", "Title the article"),
    ("<article><p>the article</p></article><div id='comments'><h3>Comments</h3>{long}</div>", "the article"),
    ("<main><article><p>the article</p><article class='comment'>{long}</article></article></main>", "the article"),
    ("<article><p>the article</p></article><article class='comment'>{long}</article>", "the article"),
    ("<div><p>the article</p><ol class='comment-list'><li>{long}</li></ol></div>", "the article"),
    ("<article class='comment'><p>all there is</p></article>", "all there is"),
])
def test_comments_of_any_length_are_left_out(page, text):
    assert html_text.main_text(page.format(long=LONG)) == text


def test_pages_that_mark_their_article_vote_and_follow_the_winner(spark):
    """On a host that agrees on its article element, a page keeps to it even if more text stands around."""
    page = "<body><div class='wrap'><article class='post-{n}'><h1>T{n}</h1><p>{text}</p></article></div><div class='x'><p>{more}</p></div></body>"
    texts = ["long text " * 30, "other text " * 30, "third text " * 30, "short"]
    rows = [(i, "http://h.example/", page.format(n=i, text=t, more="around it " * 9)) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    assert html_text.proposed_container(rows[0][2])[0] == "/div.wrap/article.post-#"
    assert {r.page_id: r.text for r in html_text.extract_pages(table).collect()} == {i: f"T{i} {t}".strip() for i, t in enumerate(texts)}


# Made-up parts of pages: what belongs to the article, and what stands around it.
inline = st.lists(st.tuples(st.sampled_from(["{}", "<b>{}</b>", "<a href='/x'>{}</a>", "{}<!-- no -->", "<span class='hint'>{}</span>"]),
                            st.text(st.sampled_from("ab<&>\"é \n"), min_size=1, max_size=8)), min_size=1, max_size=4)
block = st.tuples(st.sampled_from(["<p>{}</p>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote><p>{}</p></blockquote>", "<div>{}</div>", "<p>{}"]), inline)
around = st.sampled_from(["", "<nav><a href='/'>Home</a></nav>", "<script>var a = '<p>no</p>';</script>", "<style>p { color: red }</style>", "<div class='ad'>Buy</div>",
                          "<form><input name='q'><button>Go</button></form>", "<aside>See also</aside>", "<footer>The end</footer>"])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(block, around), min_size=1, max_size=8))
def test_text_of_any_article_is_that_of_its_blocks(parts):
    page, expected = "", []
    for ((tag, pieces), beside) in parts:
        page += tag.format("".join(form.format(html.escape(text)) for form, text in pieces)) + beside
        expected += " ".join("".join(text for _, text in pieces).split()).split()
    page = f"<body><header>Site</header><div class='wrap'><article><h1>Title</h1>{page}</article></div></body>"
    assert html_text.main_text(page) == " ".join(["Title", *expected])


# Made-up turns: control strings and backslashes in any order.
spoken = st.lists(st.sampled_from([*chat.INSTRUCTIONS.controls, "\\", "[", "<", "/", "a", " "]), max_size=8).map("".join)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "", "tool[TEXT]"]), spoken), max_size=5))
def test_formatted_turns_read_back(turns):
    parts = chat.segments(turns, chat.INSTRUCTIONS)
    assert chat.read_back("".join(text for text, _ in parts), chat.INSTRUCTIONS) == turns
    assert [chat.unescape(t, chat.INSTRUCTIONS) for t, loss in parts if loss] == [t for role, t in turns if role == "assistant"]


def test_conversations_are_ordered_and_faults_named(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (2, 0, "assistant", None), (None, 0, None, "x"), (3, 0, "user", "q"), (3, 0, "user", "q")]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    found = {r.conv_id: r for r in jobs.conversation_digests(table).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[1].fault) == (2, 1, None)
    assert found[2].fault == "assistant after start" and found[3].fault == "user after user" and found[None].n_turns == 1
    assert jobs.conversation_digests(table.limit(0)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer model")
def test_token_ids_match_the_model_and_decode_to_the_text(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    texts = ["  a  b\n\nc ", "", None, "梦 \U0001F600", "x" * 50_000, "same", "same"]
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, ids int")
    found = tokens.encode(table, tokens.read_model(path))
    plain = sentencepiece.SentencePieceProcessor(model_file=path)
    assert {r.doc_id: r.ids for r in found.collect()} == {i: plain.encode(t or "") for i, t in enumerate(texts)}
    assert found.where("lossless AND n_tokens = size(ids)").count() == len(texts)
    assert dict(tokens.decode(found, tokens.read_model(path)).collect()) == {i: t or "" for i, t in enumerate(texts)}
    assert tokens.encode(table.limit(0), tokens.read_model(path)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer model")
def test_token_ids_are_those_of_plain_merging(spark):
    """Join the neighbours whose union ranks highest until none is a piece; characters without a piece become bytes."""
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rank = {model.id_to_piece(i): model.get_score(i) for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}

    def merged(text):
        parts = list("▁" + text.replace(" ", "▁")) if text else []
        while True:
            pairs = [(-rank[a + b], i) for i, (a, b) in enumerate(itertools.pairwise(parts)) if a + b in rank]
            if not pairs:
                return [i for p in parts for i in ([model.piece_to_id(p)] if p in rank else [model.piece_to_id(f"<0x{b:02X}>") for b in p.encode()])]
            at = min(pairs)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    rng = random.Random(3)
    words = ["the", "unbelievable", "tokens", "aaaaaaa", "été", "日本語", "\U0001F600", "3.14159", "x_y", " ", "\n", "don't", "ﬀ"]
    texts = ["", *(rng.choice(["", " "]).join(rng.choices(words, k=rng.randint(1, 15))) for _ in range(100))]
    found = tokens.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), tokens.read_model(path))
    assert {r.doc_id: r.ids for r in found.collect()} == {i: merged(t) for i, t in enumerate(texts)}
