"""Quality rules on texts that repeat themselves.

A suffix array over the words of a text brings equal passages side by side.
The longest common prefix of neighbours gives every maximal repeated
substring. The union of their spans and the longest of them show whether the
text mostly repeats itself.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from gravtab.llm.corpus import read_documents, with_text_features

SYMBOLS = b"#*$%&|<>"
# A document fails if it has fewer words or more words in repeated triples.
LEAST_WORDS = 50
MOST_TRIPLE_PERCENT = 50
# Repeats of PASSAGE_WORDS or more may cover so much of a text, and none may
# be longer than so many words.
PASSAGE_WORDS = 10
MOST_COVERED_PERCENT = 30
LONGEST_REPEAT = 300
# Texts are put into one suffix array up to so many words at a time.
BLOCK_WORDS = 250_000

MEASURES = StructType([StructField(name, LongType()) for name in (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_passage_words", "longest_repeat")]
    + [StructField("base_failed", BooleanType()), StructField("kept", BooleanType())])


def longest_repeats(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each position the length of the longest passage that starts there
    and also starts elsewhere in the same text; 0 where it is one word long
    or none. ``words`` are the word numbers of texts laid end to end and
    ``texts`` the rising text number of each word.

    Suffixes are sorted by prefix doubling. A suffix that no other equals over
    2**k words has its place and leaves the sort. The ranks of each round tell
    equal passages of 2**k words, from which the common prefix of neighbours
    follows bit by bit.
    """
    n = len(words)
    repeats = np.zeros(n, np.int64)
    if not n:
        return repeats
    key = texts.astype(np.int64) * (int(words.max()) + 1) + words
    order = np.argsort(key, kind="stable")
    ordered = key[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]]
    # One rank more, for what follows the last word; ranks of words are positive.
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(1, n + 1), 0))
    alone = new & np.r_[new[1:], True]
    active, levels, candidates, step = order[~alone], [rank], None, 1
    while len(active):
        follows = rank[np.minimum(active + step, n)]
        order = np.lexsort((follows, rank[active]))
        active, follows = active[order], follows[order]
        first = rank[active]
        group = np.r_[True, first[1:] != first[:-1]]
        new = group | np.r_[True, follows[1:] != follows[:-1]]
        at = np.arange(len(active))
        inside = (np.maximum.accumulate(np.where(new, at, 0))
                  - np.maximum.accumulate(np.where(group, at, 0)))
        rank = rank.copy()
        rank[active] = first + inside
        active = active[~(new & np.r_[new[1:], True])]
        if candidates is None:
            candidates = active
        levels.append(rank)
        step *= 2
    if candidates is None or len(candidates) < 2:
        return repeats
    suffixes = candidates[np.argsort(rank[candidates])]
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(left), np.int64)
    for level in reversed(range(len(levels))):
        ranks = levels[level]
        a, b = np.minimum(left + common, n), np.minimum(right + common, n)
        common += np.where((ranks[a] == ranks[b]) & (ranks[a] > 0), 1 << level, 0)
    repeats[left] = common
    repeats[right] = np.maximum(repeats[right], common)
    return repeats


def covered(repeats: np.ndarray, least: int) -> np.ndarray:
    """Positions inside a repeated passage of at least ``least`` words."""
    at = np.arange(len(repeats))
    return np.maximum.accumulate(np.where(repeats >= least, at + repeats, 0)) > at


def _repeat_measures(texts: list[list[bytes]]) -> np.ndarray:
    """Per text: words in repeated triples, words in repeated passages,
    longest repeat."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(text) for text in texts])
    words = np.fromiter((numbers.setdefault(word, len(numbers)) for text in texts for word in text),
                        np.int64, int(sizes.sum()))
    owner = np.repeat(np.arange(len(texts)), sizes)
    repeats = longest_repeats(words, owner)
    triples = np.bincount(owner, covered(repeats, 3), len(texts))
    passages = np.bincount(owner, covered(repeats, PASSAGE_WORDS), len(texts))
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, owner, repeats)
    return np.stack([triples, passages, longest], 1).astype(np.int64)


def text_measures(texts: list[bytes]) -> list:
    """The columns of MEASURES for a list of texts."""
    words = [text.split() for text in texts]
    repeats, first, size = [], 0, 0
    for end, text in enumerate(words, 1):
        size += len(text)
        if size >= BLOCK_WORDS or end == len(words):
            repeats.append(_repeat_measures(words[first:end]))
            first, size = end, 0
    triples, passages, longest = np.concatenate(repeats).T if repeats else np.zeros((3, 0), np.int64)
    n_words = np.array([len(text) for text in words], np.int64)
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    failed = (n_words < LEAST_WORDS) | (100 * triples > MOST_TRIPLE_PERCENT * n_words)
    repetitive = (100 * passages > MOST_COVERED_PERCENT * n_words) | (longest > LONGEST_REPEAT)
    return [n_words, np.array([len(b"".join(text).decode()) for text in words], np.int64),
            np.array([len(text) - len(text.translate(None, SYMBOLS)) for text in texts], np.int64),
            np.array([len(line) - len(set(line)) for line in lines], np.int64),
            triples, passages, longest, failed, ~(failed | repetitive)]


def repetition_measures(docs: DataFrame) -> DataFrame:
    """doc_id and the repetition measures and verdict of every document.

    ``docs`` needs doc_id and text. Texts without words (NULL, empty, blank)
    have zero in every measure and fail. Repeated rows are judged each for
    itself; equal texts get equal verdicts.
    """
    return with_text_features(docs, ["doc_id"], MEASURES, text_measures)


def unrepetitive_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text passes the rules, columns unchanged."""
    verdict = StructType([StructField("_passes", BooleanType())])
    return (with_text_features(docs, docs.columns, verdict, lambda texts: text_measures(texts)[-1:])
            .where(F.col("_passes")).select(*docs.columns))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of all documents."""
    return repetition_measures(read_documents(spark, base_dir))
