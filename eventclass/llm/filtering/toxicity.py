"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on word-level labels. When only document-level labels exist, ``mark_spans`` derives word labels: in
each toxic document, it marks the words and prefixes that are significantly more frequent in toxic documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    explode,
    struct,
    when,
    xxhash64,
)

from eventclass.llm.common.batches import group_into_lists, map_texts, iter_text_slices
from eventclass.llm.common.learning import fit_logistic, sample_texts, sigmoid
from eventclass.llm.common.shingles import shingle_sets
from eventclass.llm.common.words import Words, combine_hashes, letter_alphabet
from eventclass.llm.filtering.chain_crf import FEATURE_SLOTS, ChainTagger
from eventclass.operators.relational import max_row_per_key, union_all
from eventclass.runtime.workspace import Keep, scratch_tables

# Features are the full word and its prefixes of these lengths, which generalise to forms not seen in training.
_PREFIX_LENGTHS = (None, *range(3, 9))
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
# Prior weights for the intercept, log toxic mass and log word count: a single toxic word flags only a short text.
_CALIBRATION_PRIOR = np.array([0.0, 6.0, -1.0])


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level tagger and the logistic weights that convert its marginals to a document score."""

    tagger: ChainTagger
    calibration: np.ndarray

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score and toxic spans of each text."""
        words, marginals = _tag_words(texts, self.tagger)
        scores = sigmoid(
            _compute_document_features(words, marginals) @ self.calibration
        ) * (words.counts > 0)
        return pa.StructArray.from_arrays(
            [scores, _extract_spans(words, marginals >= 0.5)], ["score", "spans"]
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    rows_per_class: int = 10_000,
    bytes_per_class: int = 2_000_000,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic: 0 or 1).

    Up to ``rows_per_class`` labelled documents per class are sampled by hash, and the CRF is fitted on up to
    ``bytes_per_class`` of their untruncated texts. Exact duplicates and most near-duplicates are removed. Null ids,
    texts and labels are ignored; conflicting labels resolve to toxic. Without toxic examples, the model tags nothing.
    """
    spark = docs.sparkSession
    distinct_labels = labels.select("doc_id", col("toxic").cast("int")).distinct()
    sampled_labels = union_all(
        distinct_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(rows_per_class)
        for label in (0, 1)
    )
    labelled_docs = (
        docs.select("doc_id", "text").dropna().join(broadcast(sampled_labels), "doc_id")
    )
    with scratch_tables(spark, "toxicity") as checkpoint:
        hashed_docs = labelled_docs.select(
            map_texts(spark, _compute_minhash, "long").alias("family"), "toxic", "text"
        )
        examples = checkpoint(
            max_row_per_key(hashed_docs, ["family"], ["toxic", "text"]).drop("family")
        )
        tagger = fit_tagger(
            mark_spans(examples, checkpoint), rows_per_class, bytes_per_class
        )
        return ToxicityModel(tagger, _calibrate(examples, tagger, 2 * rows_per_class))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and ``spans``, using only each row's full ``text``.

    A span is a run of words that are each more likely toxic than not; ``start`` and ``end`` are zero-based code point
    offsets, with ``end`` exclusive. Null texts and texts without words score 0. Existing columns with these names are
    overwritten; all others are preserved. Duplicate rows are each scored, and empty input produces empty output.
    """
    result = map_texts(
        docs.sparkSession, model.judge, f"struct<score: double, spans: {_SPANS_SCHEMA}>"
    )
    predicted = (result["score"] >= 0.5).cast("int")
    return docs.withColumns(
        {"score": result["score"], "predicted": predicted, "spans": result["spans"]}
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that ``score_toxicity`` predicts to be toxic, preserving the input columns."""
    scored_docs = score_toxicity(docs.select("text", struct("*").alias("row")), model)
    return scored_docs.filter(col("predicted") == 0).select("row.*")


def mark_spans(examples: DataFrame, checkpoint: Keep) -> DataFrame:
    """Add a ``spans`` column to ``examples`` (text, toxic), derived from the document-level labels.

    If a toxic document has no significant word, its highest-scoring words are marked, provided they reach half the
    significance threshold. Non-toxic documents have no spans.
    """
    slots, strengths = _find_toxic_features(examples, checkpoint)

    def find_spans(texts: pa.Array) -> pa.Array:
        strength_by_slot = np.zeros(FEATURE_SLOTS, np.float32)
        strength_by_slot[slots] = strengths
        words = Words(texts, letter_alphabet())
        word_scores = strength_by_slot[_extract_features(words)].max(axis=0)
        max_scores = np.zeros(words.text_count, np.float32)
        np.maximum.at(max_scores, words.owners, word_scores)
        return _extract_spans(
            words, word_scores >= max_scores.clip(0.5, 1)[words.owners]
        )

    spans = when(
        col("toxic") == 1, map_texts(examples.sparkSession, find_spans, _SPANS_SCHEMA)
    )
    return examples.withColumn("spans", spans.otherwise(array().cast(_SPANS_SCHEMA)))


def fit_tagger(
    annotated_docs: DataFrame, rows_per_class: int, bytes_per_class: int
) -> ChainTagger:
    """Fit the CRF on a sample of ``annotated_docs`` (text, toxic, spans), applying both limits to each class.

    The spans may come from ``mark_spans`` or from annotators. A word is labelled toxic if it starts within a span.
    """
    examples = annotated_docs.select("text", "toxic", "spans")
    sample = pa.concat_tables(
        sample_texts(
            examples.filter(col("toxic") == label),
            "text",
            rows_per_class,
            bytes_per_class,
        )
        for label in (0, 1)
    )
    spans = iter(sample["spans"].to_pylist())
    batches = [*iter_text_slices(sample["text"].combine_chunks())] or [
        pa.array([], pa.string())
    ]
    return ChainTagger.fit(
        *map(
            np.hstack,
            zip(
                *(_build_tagger_inputs(texts, spans) for texts in batches), strict=True
            ),
        )
    )


def _build_tagger_inputs(
    texts: pa.Array, spans: Iterator[list[dict] | None]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-word features, chain links and tags, consuming one item from ``spans`` for each text."""
    words = Words(texts, letter_alphabet())
    span_mask = np.zeros(len(words.characters), bool)
    for text_mask in np.split(span_mask, words.text_starts)[1:-1]:
        for span in next(spans) or []:
            text_mask[span["start"] : span["end"]] = True
    return (
        _extract_features(words).astype(np.int32),
        words.follows,
        span_mask[words.starts],
    )


def _extract_features(words: Words) -> np.ndarray:
    hashes = [
        combine_hashes(words.hashes(length), group_id)
        for group_id, length in enumerate(_PREFIX_LENGTHS)
    ]
    return (np.array(hashes) & np.uint64(FEATURE_SLOTS - 1)).view(np.int64)


def _tag_words(texts: pa.Array, tagger: ChainTagger) -> tuple[Words, np.ndarray]:
    words = Words(texts, letter_alphabet())
    return words, tagger.marginals(_extract_features(words), words.follows)


def _compute_document_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Return the intercept term, log toxic mass and log word count for each text.

    Toxic mass is the sum of squared marginals, so small probabilities on harmless words do not add up in long texts.
    """
    toxic_mass = words.totals(marginals**2)
    return np.column_stack(
        [np.ones(words.text_count), np.log1p(toxic_mass), np.log1p(words.counts)]
    )


def _extract_spans(words: Words, in_span: np.ndarray) -> pa.Array:
    continues_span = in_span & np.roll(in_span, 1) & words.follows
    is_start = in_span & ~continues_span
    is_end = in_span & ~np.roll(continues_span, -1)
    offsets = words.text_starts[words.owners[is_start]]
    spans = pa.StructArray.from_arrays(
        [words.starts[is_start] - offsets, words.ends[is_end] - offsets],
        ["start", "end"],
    )
    return group_into_lists(words.owners[is_start], spans, words.text_count)


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Return one MinHash value per text, which near-duplicates are likely to share."""
    return pa.array(
        [shingles[:1].view(np.int64).sum() for shingles in shingle_sets(texts, 5)],
        pa.int64(),
    )


def _vocabulary_features(texts: pa.Array) -> pa.Array:
    """Return the features of each text's distinct words. A shared prefix is counted once per distinct word."""
    words = Words(texts, letter_alphabet())
    first_indices = np.sort(
        np.unique(combine_hashes(words.hashes(), words.owners), return_index=True)[1]
    )
    slots = _extract_features(words)[:, first_indices].T.ravel().astype(np.int32)
    return group_into_lists(
        words.owners[first_indices].repeat(len(_PREFIX_LENGTHS)),
        slots,
        words.text_count,
    )


def _find_toxic_features(
    examples: DataFrame, checkpoint: Keep
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features that occur mostly in toxic documents (at most ``FEATURE_SLOTS``) and their strengths.

    Strength is a log-likelihood ratio, normalised by the maximum expected by chance across all tested features.
    """
    features = map_texts(examples.sparkSession, _vocabulary_features, "array<int>")
    occurrences = examples.select("toxic", explode(features).alias("slot"))
    counts = occurrences.groupBy("slot").agg(
        F.sum("toxic").alias("toxic"), count("*").alias("total")
    )
    counts = checkpoint(counts.filter(col("total") > 1))
    num_features, toxic_total, total = counts.agg(
        count("*"), F.sum("toxic"), F.sum("total")
    ).first()
    base_rate = ((toxic_total or 0) + 1) / ((total or 0) + 2)
    toxic_features = counts.filter(
        col("toxic") > col("total") * (1 + base_rate) / 2
    ).toArrow()
    num_toxic = toxic_features["toxic"].to_numpy()
    num_total = toxic_features["total"].to_numpy()
    num_clean = num_total - num_toxic
    llr = num_toxic * np.log(num_toxic / (num_total * base_rate)) + num_clean * np.log(
        np.maximum(num_clean, 1) / (num_total * (1 - base_rate))
    )
    return toxic_features["slot"].to_numpy(), llr / math.log(num_features + 2)


def _calibrate(examples: DataFrame, tagger: ChainTagger, max_rows: int) -> np.ndarray:
    def compute_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(_compute_document_features(*_tag_words(texts, tagger))))

    features = map_texts(examples.sparkSession, compute_features, "array<double>")
    features_df = examples.select(
        xxhash64("text").alias("draw"), "toxic", features.alias("summary")
    )
    sample = features_df.orderBy("draw").limit(max_rows).toArrow()
    feature_matrix = np.array(sample["summary"].to_pylist()).reshape(
        -1, len(_CALIBRATION_PRIOR)
    )
    return fit_logistic(
        feature_matrix, sample["toxic"].to_numpy(), _CALIBRATION_PRIOR, ridge=0.1
    )
