"""Search, token alignment and web archives against plain versions, on small made-up rows."""

import base64
import gzip
import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import alignment, jobs, search, tokens, warc

WORDS = [f"w{i}" for i in range(40)] + ["Été", "日本", "a_b", "X-y"]


def plain_ranking(docs, text, k):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
    bags = [(i, Counter(split(t))) for i, t in docs if split(t)]
    n, length = len(bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    found = []
    for i, bag in bags:
        m = 75 + 25 * sum(bag.values()) * n // length
        score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in split(text) if bag[t])
        if score:
            found.append((-score, i is None, i or 0))
    return [(None if none else i, -s) for s, none, i in sorted(found)[:k]]


def test_ranking_is_that_of_scoring_every_document(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(WORDS, range(1, len(WORDS) + 1), k=rng.randint(1, 60))) for _ in range(300)]
    rows = [*enumerate(texts + [texts[5]] * 30 + [None, "", " -- ", "w1 " * 40_000]), (None, texts[5])]
    items = [(0, texts[5]), (1, "W1 w1 w2, Été"), (2, None), (3, "unknown"), (4, " ".join(WORDS)), (None, "w7 w39 w39")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id bigint, text string, item int").repartition(5)
    queries = spark.createDataFrame([(*item, 1) for item in items], "item_id bigint, text string, score int")
    found = search.ranked(docs, queries, 20).collect()
    for item, text in items:
        own = sorted((r for r in found if r.item_id == item), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert [(r.doc_id, r.score) for r in own] == plain_ranking(rows, text, 20)
    assert search.ranked(docs.limit(0), queries).count() == 0 and search.ranked(docs, queries.limit(0)).count() == 0


def test_intervals_are_split_and_left_out_without_loss(monkeypatch):
    monkeypatch.setattr(search, "POSTINGS_AT_ONCE", 4)
    rng = np.random.default_rng(3)
    for _ in range(30):
        cells = np.flatnonzero(rng.random((6, 200)) < rng.random((6, 1)))
        term, document = np.divmod(cells, 200)
        impacts = rng.integers(1, 50, len(cells))
        query, times = np.array([0, 2, 3, 5]), np.array([1, 3, 1, 2])
        scores = np.zeros((6, 200), np.int64)
        scores[term, document] = impacts
        total = times @ scores[query]
        best = [(int(total[d]), int(d)) for d in np.lexsort((np.arange(200), -total))[:7] if total[d] > 0]
        assert search.Segment.build(term, document, impacts).search(query, times, 7, 1) == best


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.booleans()), min_size=1, max_size=60), st.integers(1, 9))
def test_pieces_of_the_merge_give_the_overlaps_of_the_whole(cuts, piece):
    a = np.array([i + 1 for i, (x, _) in enumerate(cuts[:-1]) if x] + [len(cuts)])
    b = np.array([i + 1 for i, (_, y) in enumerate(cuts[:-1]) if y] + [len(cuts)])
    spans = lambda ends: list(zip([0, *ends[:-1].tolist()], ends.tolist()))
    expected = [(i, j, x[1] == y[1]) for i, x in enumerate(spans(a)) for j, y in enumerate(spans(b)) if max(x[0], y[0]) < min(x[1], y[1])]
    assert list(zip(*map(np.ndarray.tolist, alignment.overlaps(a, b, piece)))) == expected
    takes_a, takes_b = alignment.merge_path(a, b, piece)
    assert (np.diff(takes_a + takes_b)[:-1] == piece).all()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_alignment_of_whole_texts(spark):
    import sentencepiece
    import tokenizers

    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in (jobs.BYTE_LEVEL_TOKENIZER, jobs.PIECE_MODEL)]
    first, second = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    models = [tokens.read_model(name) for name in files]
    a_bytes, b_bytes = alignment.Aligner(*models).a_bytes, alignment.Aligner(*models).b_bytes
    texts = [None, "", " ", "\n", "The quick brown fox", "  two  spaces\n\n and\ttabs ", "x▁y", "<|endoftext|> </s> <0x41>", "日本語 \U0001F600 naïve", "don't 12345 " * 50,
             "ab" * 20_000, "The quick brown fox", "\x1c a b　 c"]
    expected, links = {}, {}
    for i, text in enumerate(texts):
        sides = [first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)] if text else [[], []]
        parts = [[table[t] for t in ids] for ids, table in zip(sides, (a_bytes, b_bytes))]
        if not text or any(b"".join(p) != f" {text}".encode() for p in parts):
            expected[i], links[i] = (0, 0, 0, 0, ""), []
            continue
        ends = [np.cumsum([len(t) for t in p]).tolist() for p in parts]
        common, groups = sorted(set(ends[0]) & set(ends[1])), []
        for low, high in zip([0, *common], common):
            groups.append("|".join(",".join(str(t) for t, e in zip(ids, own) if low < e <= high) for ids, own in zip(sides, ends)))
        owner = [np.repeat(ids, [len(t) for t in p]) for ids, p in zip(sides, parts)]
        new = sorted({0, *ends[0], *ends[1]})[:-1]
        links[i] = [(int(owner[0][at]), int(owner[1][at])) for at in new]
        expected[i] = (len(sides[0]), len(sides[1]), len(common), len(new), hashlib.sha256(";".join(groups).encode()).hexdigest())
    count = Counter(pair for own in links.values() for pair in own)
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, block int").repartition(3)
    found = alignment.align_tokens(table, *models)
    for r in found.collect():
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == expected[r.doc_id]
        assert r.count_sum == sum(count[p] for p in links[r.doc_id]) and r.n_best == sum(count[p] == best[p[1]] for p in links[r.doc_id])
    assert found.count() == len(texts) and alignment.align_tokens(table.limit(0), *models).count() == 0


def sha1(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_pages_come_back_from_their_archives(spark, scratch):
    same = "<p>same</p>" * 30
    pages = [(1, "http://a.example/", same), (2, "http://a.example/ü b\r\nx", same), (7, None, same), (3, "", None), (4, "u", ""), (5, "u", "é\r\n\r\nWARC/1.1\r\n"),
             (6, "u", "x" * (1 << 24)), (None, "u", same), (None, "u", "alone"), (8, "u", "twice"), (8, "u", "twice")]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, value string")
    warc.write_archives(table.repartition(2), f"{scratch}/archives")
    found = warc.read_archives(spark, f"{scratch}/archives", suffix=".txt").collect()
    assert all(r.fault is None for r in found)
    key = lambda r: (r[0] or "", r[1], r[2], r[3] or "")
    expected = [(i and str(i), len((h or "").encode()), sha1((h or "").encode()), {1: "7", 2: "7", 3: "4"}.get(i)) for i, _, h in pages]
    ids = [re.fullmatch("<urn:page:(.*)>", r.record_id)[1] or None for r in found]
    assert sorted([(i, r.payload_bytes, r.payload_digest, r.refers_to and r.refers_to[10:-1]) for i, r in zip(ids, found)], key=key) == sorted(expected, key=key)
    assert {r.payload.decode() for r in found if r.type == "response"} == {h or "" for _, _, h in pages}
    # Whole archives are valid for any gzip reader.
    for name in os.listdir(f"{scratch}/archives"):
        if name.startswith("part"):
            gzip.open(f"{scratch}/archives/{name}").read()
    warc.write_archives(table.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none", suffix=".txt").count() == 0


def test_page_ids_of_any_text_are_read_from_record_names(spark):
    names = ["a%b +/é", "", "7"]
    records = [(warc.parse_record(gzip.decompress(warc.record(name or None, None, b"", "2026-01-01T00:00:00Z")))[1],) for name in names] + [(None,)]
    assert [r[0] for r in spark.createDataFrame(records, "name string").select(warc.page_key("name")).collect()] == ["a%b +/é", None, "7", None]


@pytest.mark.parametrize("compressed", [True, False])
def test_records_after_damage_are_found_and_gaps_reported(spark, scratch, compressed):
    """Archives damaged on purpose: a flipped byte, a cut record, foreign bytes, and a record inside a payload."""
    rng = random.Random(2)
    made = [warc.record(i, "u", bytes(rng.choices(b"abc <>\n", k=3000)), "2026-01-01T00:00:00Z") for i in range(8)]
    made[5] = warc.record(5, "u", made[1] if compressed else gzip.decompress(made[1]), "2026-01-01T00:00:00Z")
    parts = made if compressed else [gzip.decompress(r) for r in made]
    broken = bytearray(parts[2])
    broken[len(broken) // 2] ^= 1
    pieces = [parts[0], parts[1], bytes(broken), parts[3], b"foreign bytes", parts[4], parts[5], parts[6][:-700], parts[7], parts[0][:200]]
    suffix = ".gz" if compressed else ".warc"
    os.mkdir(f"{scratch}/damaged")
    for name in ("one", "two"):
        with open(f"{scratch}/damaged/{name}{suffix}", "wb") as file:
            file.write(b"".join(pieces))
    found = warc.read_archives(spark, f"{scratch}/damaged", compressed, suffix).collect()
    for archive in {r.archive for r in found}:
        rows = sorted((r for r in found if r.archive == archive), key=lambda r: r.offset)
        starts = np.cumsum([0, *map(len, pieces)]).tolist()
        assert [(r.record_id, r.offset) for r in rows if not r.fault] == [(f"<urn:page:{i}>", starts[k]) for i, k in ((0, 0), (1, 1), (3, 3), (4, 5), (5, 6), (7, 8))]
        assert [(r.offset, r.length) for r in rows if r.fault] == [(starts[k], len(pieces[k])) for k in (2, 4, 7, 9)]
        assert sum(r.length for r in rows) == starts[-1]
    assert len({r.archive for r in found}) == 2
