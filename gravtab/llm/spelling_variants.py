"""Spelling variants grouped under their most frequent form.

Two words are near if one letter inserted, deleted or replaced turns one into
the other. Whatever that letter is, either the first or the last half of a
word is untouched. So each word is looked up twice in an index of the
vocabulary, once from either end: one half is matched exactly and the match is
then extended across the rest with one error allowed.

The index is an FM-index in both directions. The words are laid end to end
with a delimiter and all suffixes are sorted; the suffixes that start with a
pattern are an interval of ranks, and counting letters in the column before
the suffixes extends a pattern by one letter on its left. The index of the
reversed words extends patterns on their right.

Words that share their first, or last, letters share an index. Each task
holds one index of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gravtab.llm.corpus import read_documents
from gravtab.session import store_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LETTERS = 6
LEAST_COUNT = 5
# A variant's form occurs at least so many times as often.
FORM_FACTOR = 5
# One in so many pairs of document and word loses a letter.
SLIP_EVERY = 199
# Words of one index, about; an index is built and searched in one task.
INDEX_WORDS = 20_000


class VocabularyIndex:
    """Suffix ranks over distinct words, each followed by a delimiter."""

    def __init__(self, words: Sequence[str]):
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        points = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32)
        self.letters, text = np.unique(points, return_inverse=True)  # 0 is the delimiter
        self.size = len(text)
        self.suffixes = _sorted_rotations(text)
        self.before = text[self.suffixes - 1]
        # Sorted by letter, then rank: a binary search counts the suffixes
        # that start with a letter and the rest of a pattern.
        self._ranks = np.sort(self.before * self.size + np.arange(self.size))

    def codes(self, points: np.ndarray) -> np.ndarray:
        """Letter numbers; -1 for letters that no word has."""
        at = np.minimum(np.searchsorted(self.letters, points), len(self.letters) - 1)
        return np.where(self.letters[at] == points, at, -1)

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the patterns with one more letter on their left."""
        low = np.searchsorted(self._ranks, letter * self.size + low)
        high = np.searchsorted(self._ranks, letter * self.size + high)
        return low, np.where(letter < 0, low, high)

    def letters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The letters that extend each interval, as positions in ``low`` and
        letters. Equal intervals are looked at once."""
        _, one, same = np.unique(low, return_index=True, return_inverse=True)
        width = high[one] - low[one]
        owner = np.repeat(np.arange(len(one)), width)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(width) - width, width)
        found = np.unique(owner * len(self.letters) + self.before[low[one][owner] + inside])
        owner, letter = np.divmod(found[found % len(self.letters) > 0], len(self.letters))
        count = np.bincount(owner, minlength=len(one))
        first = np.cumsum(count) - count
        state = np.repeat(np.arange(len(low)), count[same])
        inside = np.arange(len(state)) - np.repeat(np.cumsum(count[same]) - count[same], count[same])
        return state, letter[first[same][state] + inside]

    def words_at(self, ranks: np.ndarray) -> np.ndarray:
        """Numbers of the words that follow the delimiters at ``ranks``."""
        return np.searchsorted(self.starts, (self.suffixes[ranks] + 1) % self.size)


def _sorted_rotations(text: np.ndarray) -> np.ndarray:
    """Starts of all rotations of ``text`` in sorted order, by prefix doubling."""
    rank, step, n = text.astype(np.int64), 1, len(text)
    while True:
        key = rank * (n + 1) + np.roll(rank, -step)
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.r_[0, np.cumsum(ordered[1:] != ordered[:-1])]
        if step >= n or new[-1] == n - 1:
            return order
        rank = np.empty(n, np.int64)
        rank[order] = new
        step *= 2


def half_matches(index: VocabularyIndex, queries: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of queries and words that are equal in the query's last half
    and differ by one letter before it. A pair may come several times.

    All queries are read from their last letter on, side by side.
    """
    size = np.fromiter(map(len, queries), np.int64, len(queries))
    ends = np.cumsum(size)
    codes = index.codes(np.frombuffer("".join(queries).encode("utf-32-le"), np.uint32))
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def states(query, low, high):
        kept = low < high
        return query[kept], low[kept], high[kept]

    def joined(*parts):
        return tuple(np.concatenate(columns) for columns in zip(*parts))

    # Every word ends before a delimiter; their suffixes come first.
    everything = np.arange(len(queries))
    exact = (everything, np.zeros_like(everything), np.full_like(everything, len(index.starts)))
    changed = tuple(np.zeros(0, np.int64) for _ in range(3))
    read = 0
    while len(exact[0]) or len(changed[0]):
        query, low, high = exact
        left = size[query] > read
        letter = np.where(left, codes[np.where(left, ends[query] - 1 - read, 0)], -1)
        later = []
        open_ = read >= size[query] // 2
        if open_.any():
            q, lo, hi, own, more = (column[open_] for column in (query, low, high, letter, left))
            state, other = index.letters_before(lo, hi)
            differs = other != own[state]
            state, other = state[differs], other[differs]
            with_letter = states(q[state], *index.extend(lo[state], hi[state], other))
            changed = joined(changed, with_letter)              # a letter more than the query
            later.append(tuple(c[size[with_letter[0]] > read] for c in with_letter))  # another letter
            later.append((q[more], lo[more], hi[more]))         # a letter less
        query, low, high = changed
        done = size[query] == read
        ended = states(query[done], *index.extend(low[done], high[done], np.zeros(done.sum(), np.int64)))
        found.append((ended[0], index.words_at(ended[1])))
        query, low, high = (column[~done] for column in changed)
        changed = joined(states(query, *index.extend(low, high, codes[ends[query] - 1 - read])), *later)
        query, low, high = (column[left] for column in exact)
        exact = states(query, *index.extend(low, high, letter[left]))
        read += 1
    return joined(*found) if found else (everything, everything)


def _index_and_search(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words of one group of the vocabulary, found from one end."""
    listed, asked = rows[rows["indexed"]], rows[rows["asks"]]
    if listed.empty or asked.empty:
        return pd.DataFrame({"word": [], "near": [], "near_n": []})
    reverse = slice(None, None, -1 if rows["reversed"].iloc[0] else 1)
    index = VocabularyIndex([word[reverse] for word in listed["word"]])
    query, word = half_matches(index, [word[reverse] for word in asked["word"]])
    pairs = np.unique(query * len(listed) + word)
    query, word = np.divmod(pairs, len(listed))
    return pd.DataFrame({"word": asked["word"].to_numpy()[query], "near": listed["word"].to_numpy()[word],
                         "near_n": listed["n"].to_numpy()[word]})


def near_words(words: DataFrame, least_letters: int = LEAST_LETTERS, index_words: int = INDEX_WORDS) -> DataFrame:
    """word, near, near_n: all ordered pairs of near words.

    ``words`` has distinct word and n; all words have at least
    ``least_letters`` letters, at least 2. A half has at least half of these
    letters, and near words that share a half share them too, so words are
    grouped by them. Groups beyond ``index_words`` are cut into several
    indexes, and each of the group's words asks them all.
    """
    half = least_letters // 2
    if half < 1:
        raise ValueError("words need at least two letters")
    ends = F.explode(F.array(F.struct(F.lit(False).alias("reversed"), F.right("word", F.lit(half)).alias("letters")),
                             F.struct(F.lit(True).alias("reversed"), F.left("word", F.lit(half)).alias("letters"))))
    placed = words.select("word", "n", ends.alias("end")).select("word", "n", "end.*")
    sizes = (placed.groupBy("reversed", "letters").agg(F.count(F.lit(1)).alias("size"))
             .withColumn("parts", F.ceil(F.col("size") / index_words).cast("int")))
    # Small groups share an index: each goes to one of as many places as fill up.
    places = max(1, 2 * words.count() // index_words)
    place = F.when(F.col("parts") > 1, F.col("letters")).otherwise(
        F.pmod(F.xxhash64("letters"), F.lit(places)).cast("string"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    rows = (placed.join(sizes, ["reversed", "letters"])
            .select("word", "n", "reversed", place.alias("place"), own.alias("own"),
                    F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
            .select("word", "n", "reversed", "place", "part", (F.col("own") == F.col("part")).alias("indexed"),
                    F.lit(True).alias("asks")))
    found = rows.groupBy("reversed", "place", "part").applyInPandas(
        _index_and_search, "word string, near string, near_n bigint")
    return found.distinct()


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                slip_every: int | None = SLIP_EVERY) -> DataFrame:
    """word and n: the words of all texts with their numbers of occurrences.

    A word is a whole run of Latin letters up to U+00FF, A-Z lower-cased.
    With ``slip_every``, one in so many pairs of document and word, chosen by
    hash, loses one letter wherever it occurs in the document. Words with fewer letters or
    occurrences are left out. NULL texts have no words; repeated rows count
    each; a NULL doc_id is hashed as the empty text.
    """
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER),
                                F.lit(f"[a-zÀ-ÿ]{{{least_letters},}}"), F.lit(0))
    words = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc"),
                        F.explode(runs).alias("word"))
    if slip_every:
        chance = F.crc32(F.concat("doc", F.lit(":"), "word").cast("binary"))
        words = words.withColumn("chance", chance)
        at = (F.col("chance") % F.length("word")).cast("int")
        slipped = F.concat(F.left("word", at), F.substring("word", at + 2, F.length("word")))
        words = words.withColumn("word", F.when(F.col("chance") % slip_every == 0, slipped).otherwise(F.col("word")))
    return (words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= least_count))


def variant_groups(words: DataFrame, least_letters: int = LEAST_LETTERS, factor: int = FORM_FACTOR) -> DataFrame:
    """word, form, root, n, n_near, form_n of every word.

    ``words`` has distinct word and n. A word's form is its most frequent
    near word (of equally frequent ones the first in code-point order) if
    that occurs ``factor`` times as often or more, else NULL. The root is
    where forms lead in the end, or the word itself.
    """
    near = near_words(words, least_letters).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("near"))).alias("top"))
    is_form = -F.col("top.order") >= factor * F.col("n")
    linked = store_table(
        words.join(near, "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                F.when(is_form, F.col("top.near")).alias("form"),
                F.when(is_form, -F.col("top.order")).alias("form_n")), "forms")
    roots = linked.where("form is not null").select("word", F.col("form").alias("root"))
    # Frequencies grow along a chain, so it ends; each pass doubles the steps taken.
    while True:
        beyond = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        roots = store_table(roots.join(beyond, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "roots")
        if roots.where("_moved").isEmpty():
            break
        roots = roots.drop("_moved")
    return (linked.join(roots.select("word", "root"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def corpus_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants of the words of all documents."""
    return variant_groups(store_table(word_counts(read_documents(spark, base_dir)), "words"))
