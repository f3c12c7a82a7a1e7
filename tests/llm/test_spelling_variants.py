"""Spelling variants against a search that tries every pair of words."""

from __future__ import annotations

import random

import pytest

from gravtab.llm import spelling_variants


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    if len(a) == len(b):
        return a != b and a[at + 1:] == b[at + 1:]
    return len(b) == len(a) + 1 and a[at:] == b[at + 1:]


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {word: [v for v in counts if one_letter_apart(word, v)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= 5 * counts[word]:
            form[word] = best
    found = {}
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        found[word] = (form.get(word), root, n, len(near[word]), counts.get(form.get(word)))
    return found


def grouped(words) -> dict[str, tuple]:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n)
            for r in spelling_variants.variant_groups(words).collect()}


@pytest.mark.parametrize("letters, longest, index_words", [("ab", 9, 20_000), ("abcé", 8, 20_000), ("ab", 9, 16)])
def test_groups_equal_a_search_over_all_pairs(spark, monkeypatch, letters, longest, index_words):
    """The last case cuts each group of words into several indexes."""
    monkeypatch.setattr(spelling_variants.near_words, "__defaults__", (6, index_words))
    chance = random.Random(longest + index_words)
    counts = {"".join(chance.choices(letters, k=chance.randint(6, longest))): 5 ** chance.randint(1, 6)
              for _ in range(250)}
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert grouped(words) == expected(counts)


def test_chain_leads_to_its_last_form_and_ties_to_the_first_word(spark):
    counts = {"abcdef": 5, "abcdeg": 25, "abcdhg": 125, "abidhg": 625, "lonely": 7,
              "mnopqr": 50, "mnopqs": 50, "mnopqt": 5}
    found = grouped(spark.createDataFrame(list(counts.items()), "word string, n bigint"))
    assert found == expected(counts)
    assert found["abcdef"][:2] == ("abcdeg", "abidhg")
    assert found["mnopqt"][0] == "mnopqr"


def test_words_of_odd_texts(spark):
    """Capitals beyond A-Z stay; NULL, empty and repeated rows; extra columns."""
    rows = [(1, "Straße STRASSE Élan-Élanée strasse", "x", 1), (1, "Straße STRASSE Élan-Élanée strasse", "x", 1),
            (2, None, "x", 1), (None, "", "x", 1), (3, "short words 12ÄÖÜäöü34 " + "longword" * 5000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, word string, n bigint")
    words = spelling_variants.word_counts(docs, least_count=1, slip_every=None)
    assert {(r.word, r.n) for r in words.collect()} == {
        ("straße", 2), ("strasse", 4), ("Élanée", 2), ("ÄÖÜäöü", 1), ("longword" * 5000, 1)}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert spelling_variants.variant_groups(spelling_variants.word_counts(docs)).collect() == []
