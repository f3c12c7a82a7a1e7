"""Corpus operators against brute force on small made-up texts."""

import hashlib
import random
import struct
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gravtab.llm import (corpus, inner_product_search, mixing, near_duplicates, packing, repeated_passages,
                         repetition, sharding, text_quality, token_counts, url_reputation)
from gravtab.llm.front_coding import decode_run, encode_run, merge_runs

SCHEMA = "doc_id bigint, text string, source string, n_words string"


def made_up_text(rng, words, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, odd and empty rows."""
    rng = random.Random(5)
    base, passage = made_up_text(rng, 300), made_up_text(rng, 60)
    texts = [base, base, base.replace("w7 ", "x "), passage + " " + made_up_text(rng, 80),
             made_up_text(rng, 50) + " " + passage, None, "", " \t\n", "one", "Größe, ÉTÉ! a<|endoftext|>b",
             "ab " * 400, made_up_text(rng, 9000), "x" * 5000]
    texts += [made_up_text(rng, rng.randrange(1, 200)) for _ in range(40)]
    made = [(i, text, ("s1", "s2", None)[i % 3], "clash") for i, text in enumerate(texts)]
    return made + [made[20], (None, "text without an id", "s1", "clash")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("crowded", [repeated_passages.CROWDED, 30, 1])
def test_passages_match_brute_force(docs, rows, crowded, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    texts = [(r[1] or "").encode() for r in rows]
    seen = {}
    for text in texts:
        for i in range(len(text) - 199):
            seen[text[i:i + 200]] = seen.get(text[i:i + 200], 0) + 1
    want = []
    for row, text in zip(rows, texts):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        spans = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        left = bytes(b for b, g in zip(text, gone) if not g)
        want.append((row[0], len(text), int(gone.sum()), spans, hashlib.sha256(left).hexdigest()))
    got = [tuple(r) for r in repeated_passages.passage_digest(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_surroundings_seen_together_are_looked_up_at_their_ends_only():
    """All share what follows their anchor; what stands before it is equal or differs from its last byte on."""
    size, before = repeated_passages.PASSAGE, repeated_passages.BEFORE
    common = bytes(range(size))
    rows = [{"number": n, "times": 1, "before": before, "after": size, "first": 0, "last": before,
             "string": common + bytes([n % 2 * n]) + bytes(before - 1)} for n in range(50)]
    found = pa.Table.from_batches(repeated_passages._passage_hashes(iter([pa.RecordBatch.from_pylist(rows)]), 1)).to_pylist()
    alone = [r for r in found if r["number"] is not None and r["passage"] is not None]
    ends = {n: sorted(r["at"] for r in found if r["passage"] is None and r["number"] == n) for n in (0, 1)}
    assert ends == {0: [0, before], 1: [before, before]}
    assert {r["number"] % 2 for r in alone} == {1} and len(alone) == 25 * before
    assert sum(r["times"] for r in found) == 50 * (before + 1)


def test_runs_merge_in_order():
    rng = random.Random(1)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randrange(12))) for _ in range(n)) for n in (0, 5, 40, 1, 17)]
    merged = [runs[run].pop(0) for _, run in merge_runs([decode_run(*encode_run(r)) for r in runs])]
    assert merged == sorted(merged) and len(merged) == 63


def test_near_duplicates_match_brute_force(docs, rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()
    ids = [i for i in sets if i is not None]
    smallest = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            for b in ids:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    smallest[a] = min(smallest[a], smallest[b])
    got = near_duplicates.near_duplicate_groups(docs, 2).where("doc_id is not null").collect()
    assert {r.doc_id: r.component_id for r in got} == smallest
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in got)


def test_sketches_never_overstate_a_difference():
    draw = np.random.default_rng(5)
    for size in (0, 1, 50, 3000):
        a = np.unique(draw.integers(0, 1 << 62, size).astype(np.uint64))
        b = np.unique(np.r_[a[size // 10:], draw.integers(0, 1 << 62, size // 20 + 1).astype(np.uint64)])
        bits = near_duplicates.parity_sketch(a) ^ near_duplicates.parity_sketch(b)
        differing = sum(int(word).bit_count() for word in bits.view(np.uint64))
        assert differing <= len(np.setxor1d(a, b))
        assert size > 50 or differing >= 0.8 * len(np.setxor1d(a, b))


def test_packing_round_trip(docs, rows):
    file = packing.vocabulary_file()
    pieces = packing.pack_documents(docs, file, capacity=256).cache()
    tokenizer = packing.Tokenizer.from_file(file)
    want = sorted(struct.pack(f"<{n + 1}I", *ids, 1) for ids, n in (
        (ids, len(ids)) for ids in (tokenizer.encode(r[1] or "", add_special_tokens=False).ids for r in rows)))
    whole = {}
    for r in sorted(pieces.where("doc_id is not null and doc_id <> 20").collect(), key=lambda r: r.start):
        whole[r.doc_id] = whole.get(r.doc_id, b"") + bytes(r.ids)
    assert set(whole.values()) <= set(want) and len(whole) == len(rows) - 3
    lengths = [r.length for r in packing.assemble_sequences(pieces).collect()]
    assert all(n & (n - 1) == 0 and n <= 256 for n in lengths)
    assert sum(lengths) == sum(len(ids) // 4 for ids in want)


def test_packed_pieces_leave_before_all_texts_are_read(spark, monkeypatch):
    """A task holds the ids of a slice of its texts, not of a whole batch."""
    monkeypatch.setattr(corpus, "SLICE_BYTES", 10_000)
    monkeypatch.setattr(packing, "TaskContext", Mock(**{"get.return_value.partitionId.return_value": 0}))
    docs = Mock()
    docs.select.return_value.mapInArrow = lambda pack, schema: pack
    texts = pa.RecordBatch.from_pydict({"doc_id": range(200), "text": ["some words to pack " * 50] * 200})
    sizes = [out.num_rows for out in packing.pack_documents(docs, packing.vocabulary_file())(iter([texts]))]
    assert sizes[0] < sum(sizes) / 4


def test_repetition_matches_brute_force():
    rng = random.Random(2)
    for _ in range(30):
        texts = [[rng.randrange(4) for _ in range(rng.randrange(40))] for _ in range(3)]
        got = repetition.longest_repeats(np.array(sum(texts, []), np.int64),
                                         np.repeat(np.arange(3), [len(t) for t in texts]))
        want = []
        for t in texts:
            for i in range(len(t)):
                n = max((k for j in range(len(t)) if j != i for k in range(len(t) - max(i, j) + 1)
                         if t[i:i + k] == t[j:j + k]), default=0)
                want.append(n if n > 1 else 0)
        assert got.tolist() == want


def test_url_verdicts(spark):
    urls = ["https://A.Example.NET/en/x?q", "http://b.net/", "http://b.net", "x://shop.example.com/de/", None,
            "no scheme", "https://bad.org/a", "https://good.org/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    outcomes = spark.createDataFrame([("bad.org", 0)] * 60 + [("good.org", 1)] * 60 + [("new.org", None)],
                                     "host string, good int")
    got = {r.page_id: r for r in url_reputation.judge_urls(pages, url_reputation.host_reputation(outcomes)).collect()}
    assert [got[i].verdict for i in range(8)] == ["allow", "block", "allow", "block", "allow", "allow", "block", "allow"]
    assert (got[0].host, got[0].path, got[0].rule) == ("a.example.net", "/en/x", "example.net/en/")
    assert (got[4].host, got[5].path) == ("", "")


def test_page_outcomes_follow_labels(spark):
    # Made-up pages: two carry labelled texts, one a text without a label.
    docs = spark.createDataFrame([(1, "Plain words.\nMore of them"), (2, "Other words")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id bigint, quality int")
    pages = spark.createDataFrame([
        ("http://a.org/", "<nav>Menu</nav><h1>Plain</h1><p>Plain words.<br>More&nbsp;of <b>them</b></p>"),
        ("http://b.org/", "<h1>Other</h1>Other words"), ("http://c.org/", "<h1>New</h1># # # x")], "url string, html string")
    got = url_reputation.page_outcomes(pages, docs, labels).collect()
    assert {r.host: r.good for r in got} == {"a.org": 0, "b.org": 1, "c.org": 0}


def test_page_outcomes_compare_whole_texts(spark):
    # Made-up texts that differ only in their last word, after 1,000 letters.
    same = "plain words " * 100
    docs = spark.createDataFrame([(1, same + "good"), (2, same + "bad"), (3, None), (4, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0), (4, 0), (5, None)], "doc_id bigint, quality int")
    pages = spark.createDataFrame(
        [(f"http://{end}.org/", f"<article><h1>Plain</h1><p>{same}{end}</p></article>") for end in ("good", "bad", "new")]
        + [("http://headless.org/", f"<p>{same}bad"), ("http://empty.org/", ""), ("http://null.org/", None)],
        "url string, html string")
    got = {r.host: r.good for r in url_reputation.page_outcomes(pages, docs, labels).collect()}
    assert got == {"good.org": 1, "bad.org": 0, "new.org": 1, "headless.org": 0, "empty.org": None, "null.org": None}
    assert url_reputation.host_reputation(url_reputation.page_outcomes(pages.limit(0), docs, labels)).count() == 0


def test_cuts_keep_columns_of_any_name(spark):
    # Made-up copies with columns named like those of the job itself.
    text = "word after word " * 30
    columns = "doc_id bigint, _text_hash string, text string, _copies int, _spans string, _row int, has_text int, c0 int"
    rows = [(1, "a", text, 1, "s", 2, 3, 4), (2, "b", text, 1, "s", 2, 3, 5), (3, None, None, 1, "s", 2, 3, 6)]
    left = repeated_passages.without_repeats(spark.createDataFrame(rows, columns))
    assert left.columns == [c.split()[0] for c in columns.split(", ")]
    assert sorted(map(tuple, left.collect())) == [(*r[:2], r[2] and "", *r[3:]) for r in rows]


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-50, 50, (300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None)]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = inner_product_search.search(table, F.col("vec_id") % 20 == 0).collect()
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert [(r.vec_id, r.score) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == \
            [(i, scores[i]) for i in order]


def test_mix_reaches_targets(docs):
    rows = mixing.mix_sources(docs).collect()
    total = sum(r.size for r in rows)
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 2 * mixing.BLOCK_WORDS
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    assert abs(sum({r.source: r.target for r in rows}.values()) - 1.5 * total) < 1
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))


def test_mixed_texts_hold_the_taken_words_and_stay_in_place(spark):
    """Made-up texts; some sources are taken more than once, some in part."""
    rng = random.Random(3)
    rows = [(i, made_up_text(rng, rng.randrange(0, 90)) if i % 9 else None, ("a", "b", None, "c")[i * i % 7 % 4])
            for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mixed_documents(docs)
    # Texts are neither shuffled nor sent to Python.
    plan = mixed._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "EvalPython" not in plan
    texts = {row[0]: row[1] for row in rows}
    words = dict.fromkeys(texts, 0)
    for r in mixed.collect():
        words[r.doc_id] += len((r.text or "").split())
        assert r.text == texts[r.doc_id] or texts[r.doc_id].startswith(r.text + " ")
    assert words == {r.doc_id: r.taken for r in mixing.mix_sources(docs).collect()}


def test_shards_are_even_and_stable(spark):
    keys = spark.range(2000).select(F.col("id").alias("key"))
    now = {r.key: r.shard for r in sharding.assign_shards(keys, ["key"], 8).collect()}
    rows = sharding.assign_shards(keys, ["key"], 9).collect()
    for shard in range(9):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(2000 // 9 + (shard < 2000 % 9)))
    assert sum(now[r.key] != r.shard for r in rows) < 1000


def test_token_counts_match_plain_split():
    scores = {"▁a": -2.0, "▁ab": -2.5, "b": -1.0, "bc": -1.2, "c": -3.0, "▁": -4.0}

    def best(word):
        if not word:
            return 0.0, 0
        options = [(scores[word[:n]] + s, t - 1) for n in range(1, len(word) + 1) if word[:n] in scores
                   for s, t in [best(word[n:])]]
        s, t = best(word[1:])
        return max([*options, (s - 14.0 * len(word[0].encode()), t - len(word[0].encode()))])

    words = ["▁abc", "▁ab", "▁abcbc", "▁é", "▁", "▁bcb"]
    assert token_counts.count_tokens(words, scores) == {w: -best(w)[1] for w in words}


def test_quality_on_held_out_rows(spark, data_root):
    base = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = text_quality.document_scores(spark, base).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_empty_tables_and_columns(docs, empty):
    for made in (mixing.mixed_documents, repetition.unrepetitive_documents,
                 near_duplicates.distinct_documents, repeated_passages.without_repeats):
        assert made(docs).columns == docs.columns
        assert made(docs).count() > 0
        assert made(empty).count() == 0
    assert packing.pack_documents(empty, packing.vocabulary_file()).count() == 0
