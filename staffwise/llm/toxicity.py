"""Toxicity by multiple-instance learning: document labels teach a scorer of sentences.

Only whole documents are labelled, so each is a bag of sentences: it is toxic if at least one of
them is. A sentence's chance of being toxic is a logistic function of its words, and noisy-or joins
the sentences into the document's chance. The trained scorer then points at the offending sentences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staffwise.llm.frames import add_columns, read_documents
from staffwise.llm.words import Words, mix, slices, split_words

BUCKET_BITS = 20
TRAINING_TEXTS = 4000
TRAINING_BYTES = 20_000
FOLDS = 5
STEMS = (4, 5)

# Words are runs of letters, digits and non-ASCII bytes; sentences end at these marks.
_byte = np.arange(256)
NOT_LETTER = (_byte < 128) & ~np.array([chr(b).isalnum() for b in range(128)] + [False] * 128)
ENDS_SENTENCE = np.isin(_byte, list(b".!?\n"))


def sentence_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets of words and of their stems, their sentences' numbers and each sentence's text.

    A stem is the first 4 or 5 bytes of a longer word, so that a word's inflected forms share what is
    learnt about one of them. Sentences without a word are skipped. Upper and lower case ASCII letters
    are the same.
    """
    w = split_words(texts, NOT_LETTER)
    hashes = [w.hashes(fold_case=True)]
    for length in STEMS:
        stem = Words(w.data, w.text_start, w.start, np.minimum(w.start + length, w.stop), w.first)
        hashes.append(mix(stem.hashes(fold_case=True) + np.uint64(length)))
    bucket = (np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    text = w.text_of_word()
    marks = np.cumsum(ENDS_SENTENCE[w.data])[w.start] if len(w.start) else np.zeros(0, np.int64)
    new = np.ones(len(text), bool)
    new[1:] = (marks[1:] != marks[:-1]) | (text[1:] != text[:-1])
    return bucket, np.tile(np.cumsum(new) - 1, len(hashes)), text[new]


def sliced_sentence_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`sentence_words` of many texts, found in slices so that work arrays stay small."""
    parts, n_texts, n_sentences = [], 0, 0
    for piece in slices(pa.record_batch({"text": texts})):
        bucket, sentence, owner = sentence_words(piece.column("text"))
        parts.append((bucket, sentence + n_sentences, owner + n_texts))
        n_texts, n_sentences = n_texts + len(piece), n_sentences + len(owner)
    bucket, sentence, owner = map(np.concatenate, zip(*parts))
    return bucket, sentence, owner


@dataclass
class SentenceScorer:
    """Word weights and the score of a sentence without any of them, both on the logistic scale."""

    weights: np.ndarray
    base: float

    def sentences(self, bucket: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
        total = np.bincount(sentence, self.weights[bucket], n) + self.base
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    def texts(self, texts: pa.Array) -> np.ndarray:
        """Noisy-or over each text's sentences; 0 for a text without words."""
        bucket, sentence, owner = sentence_words(texts)
        chance = self.sentences(bucket, sentence, len(owner))
        return noisy_or(chance, owner, len(texts))


def noisy_or(chance: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    return -np.expm1(np.bincount(owner, np.log1p(-np.minimum(chance, 1 - 1e-12)), n))


def ascend(
    word: np.ndarray, sentence: np.ndarray, owner: np.ndarray, toxic: np.ndarray, n_words: int, needed: float, rounds: int
) -> tuple[np.ndarray, float]:
    """Word weights and base score of greatest noisy-or likelihood, both classes weighing the same.

    A word keeps the weight 0 unless the likelihood pulls at it by more than `needed`.
    """
    importance = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    weights, base = np.zeros(n_words), -6.0
    square, base_square = np.full(n_words, 1e-8), 1e-8
    for _ in range(rounds):
        total = np.bincount(sentence, weights[word], len(owner)) + base
        chance = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        joint = np.maximum(noisy_or(chance, owner, len(toxic)), 1e-9)
        pull = (importance * (toxic - joint) / joint)[owner] * chance
        step = np.bincount(word, pull[sentence], n_words)
        square += step**2
        rate = 0.5 / np.sqrt(square)
        weights += rate * step
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * needed, 0)
        base_square += pull.sum() ** 2
        base += 0.3 * pull.sum() / np.sqrt(base_square)
    return weights, base


def train(texts: pa.Array, toxic: np.ndarray, rounds: int = 100, sparsity: float = 2e-3) -> SentenceScorer:
    """Fit a sentence scorer to the labels of whole texts.

    A first fit picks the words that tell the classes apart; `sparsity` keeps rare words from standing
    in for the texts they occur in. A second fit weighs the picked words alone, unrestrained.
    """
    model = SentenceScorer(np.zeros(1 << BUCKET_BITS), -6.0)
    if len(set(toxic.tolist())) < 2:
        model.base = 30.0 if toxic.any() else -30.0
        return model
    bucket, sentence, owner = sliced_sentence_words(texts)
    needed = max(sparsity, 0.5 / min(toxic.sum(), (~toxic).sum()))
    for needed, rounds in ((needed, rounds), (0.0, 4 * rounds)):
        is_known = np.bincount(bucket, minlength=1 << BUCKET_BITS) > 0
        known, word = np.flatnonzero(is_known), (np.cumsum(is_known) - 1)[bucket]
        weights, model.base = ascend(word, sentence, owner, toxic, len(known), needed, rounds)
        picked = weights[word] != 0
        bucket, sentence = bucket[picked], sentence[picked]
    model.weights[known] = weights
    return model


def is_held_out(doc_id: str = "doc_id"):
    """One fold in five, told by the id alone, never teaches the scorer."""
    return F.crc32(F.col(doc_id).cast("string")) % FOLDS == 0


def fit(docs: DataFrame, labels: DataFrame) -> SentenceScorer:
    """Train on labelled documents outside the held-out fold.

    At most TRAINING_TEXTS labels of each class are used, those of lowest hashed id among texts of up to
    TRAINING_BYTES bytes, which bounds what the driver holds. Null labels are skipped.
    """
    texts = docs.select("doc_id", "text").where(F.octet_length("text") <= TRAINING_BYTES)
    told = labels.where(~is_held_out()).select("doc_id", "toxic").join(texts.select("doc_id"), "doc_id", "left_semi")
    picked = [told.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_TEXTS) for c in (0, 1)]
    table = texts.join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("text", "toxic").toArrow()
    texts = pa.concat_arrays(table.column("text").cast(pa.large_string()).chunks or [pa.array([], pa.large_string())])
    return train(texts, np.asarray(table.column("toxic")) == 1)


def scored(docs: DataFrame, model: SentenceScorer, text: str = "text") -> DataFrame:
    """`docs` with each whole text's chance of being toxic in `score` (0 for null and empty texts)."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.base))

    def make(batch: pa.RecordBatch) -> dict[str, object]:
        return {"score": SentenceScorer(*shared.value).texts(batch.column(text))}

    return add_columns(docs, T.StructType([T.StructField("score", T.DoubleType())]), make, text)


def offending_sentences(docs: DataFrame, model: SentenceScorer, threshold: float = 0.5) -> DataFrame:
    """Every sentence of `docs` whose own chance reaches `threshold`: doc_id, sentence, chance."""
    shared = docs.sparkSession.sparkContext.broadcast((model.weights.astype(np.float32), model.base))

    sentences = docs.select("doc_id", F.explode(F.split("text", r"(?<=[.!?\n])")).alias("sentence"))

    def make(batch: pa.RecordBatch) -> dict[str, object]:
        return {"chance": SentenceScorer(*shared.value).texts(batch.column("sentence"))}

    added = T.StructType([T.StructField("chance", T.DoubleType())])
    return add_columns(sentences, added, make, "sentence").where(F.col("chance") >= threshold)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score every stored document, learning from the labels outside the held-out fold."""
    docs = read_documents(spark, root)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    result = scored(docs.select("doc_id", "text"), fit(docs, labels))
    return result.select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
