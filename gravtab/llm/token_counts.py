"""Tokens per document under a unigram model, each shared prefix scored once.

The best split of a word into vocabulary pieces comes from a forward pass
over its characters, and the score at a character depends only on the prefix
up to it. Distinct words are therefore walked as a trie: in sorted order a
word keeps the scores of the prefix it shares with the word before, and only
its own remaining characters are scored. The token count at the word's end is
stored, and a document's count is the sum over its words.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from gravtab.llm.corpus import byte_texts, read_documents, text_slices

VOCABULARY = "piece_bpe_32k.model"
WORD_START = "▁"
# Words remembered per task; longer ones are counted anew each time.
REMEMBERED_WORDS = 500_000
REMEMBERED_BYTES = 64


def piece_scores(model_file: str) -> dict[str, float]:
    """Log probability of each piece of a ranked vocabulary.

    The vocabulary holds ranks, not frequencies. Frequencies are taken to
    follow Zipf's law: the piece of rank r has a weight of 1/r.
    """
    model = SentencePieceProcessor(model_file=model_file)
    pieces = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(pieces, 1)}


def count_tokens(words: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """Tokens in the best split of each word.

    Of equally good splits the one with fewer tokens counts. A character that
    no piece covers becomes one token for each of its UTF-8 bytes, each worse
    than any piece.
    """
    longest = max(map(len, scores), default=1)
    unknown = min(scores.values(), default=0.0) - 10
    counts, before = {}, ""
    best: list[tuple[float, int]] = [(0.0, 0)]  # per prefix length: score, minus the tokens
    for word in sorted(set(words)):
        shared = len(os.path.commonprefix((before, word)))
        del best[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            score, tokens = best[end - 1]
            top = (score + size * unknown, tokens - size)
            for start in range(max(0, end - longest), end):
                piece = scores.get(word[start:end])
                if piece is not None:
                    score, tokens = best[start]
                    if (score + piece, tokens - 1) > top:
                        top = (score + piece, tokens - 1)
            best.append(top)
        counts[word] = -best[-1][1]
        before = word
    return counts


def document_token_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_id, n_words, n_tokens of every document.

    ``docs`` needs doc_id and text. NULL and blank texts have no tokens;
    repeated rows are counted each for itself.
    """
    schema = "doc_id bigint, n_words bigint, n_tokens bigint"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, known = piece_scores(model_file), {}
        for batch in (part for whole in batches for part in text_slices(whole, 1)):
            texts = [text.split() for text in byte_texts(batch.column(1))]
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            new = {word for text in texts for word in text} - known.keys()
            found = count_tokens((WORD_START + word.decode() for word in new), scores)
            known.update((word, found[WORD_START + word.decode()]) for word in new)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(text) for text in texts], pa.int64()),
                 pa.array([sum(map(known.__getitem__, text)) for text in texts], pa.int64())],
                names=["doc_id", "n_words", "n_tokens"])
            for word in new:
                if len(word) > REMEMBERED_BYTES:
                    del known[word]

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(count, schema)


def corpus_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; the vocabulary is in ``tokenizer_dir``
    (default: $TOKENIZER_DIR)."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return document_token_counts(read_documents(spark, base_dir), os.path.join(folder, VOCABULARY))
