"""Language identification with error-correcting output codes (ECOC).

Each language is assigned a codeword of +1 and -1 bits. Each bit has a binary classifier over hashed
byte n-grams that separates its +1 languages from its -1 languages. Loss-weighted decoding maps a
text's predicted bits to the codeword with the lowest loss, weighting each bit by its reliability for
that language (Escalera, Pujol and Radeva, 2010). This corrects a few misclassified bits, and a text
that falls between two codewords is flagged as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, broadcast, col, inline, log, when

from doorstep.llm.batches import (
    as_matrix,
    limit_arrow_batch_size,
    to_list_array,
    lengths_to_offsets,
)
from doorstep.llm.columns import columns_except, seeded_fraction
from doorstep.sources.scratch import materialize, scratch_scope
from doorstep.sources.tables import create_small_df

UNDETERMINED = "und"

# Sanity limit on label cardinality. Together with the bucket count, it bounds the model size.
MAX_LANGUAGES = 2_000

_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
_SMOOTHING = 0.1 / _BUCKETS

# Maps each n-gram length in bytes to its odd hash multiplier.
_ORDERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}
_PADDING = " " * (max(_ORDERS) - 1)

# Lookup table: lowercase letters and non-ASCII bytes map to themselves, all other bytes to 0.
_LETTER_BYTES = np.array(
    [byte if chr(byte).islower() or byte > 127 else 0 for byte in range(256)], np.uint32
)

_CHUNK_BYTES = 2**16

# Log odds are scaled down for short texts, and halved at this many letter bytes.
_HALF_CONFIDENCE_BYTES = 8


@dataclass(frozen=True)
class LanguageModel:
    """Per-bit classifiers and decoding parameters. Build one with `fit_language_model`.

    Attributes:
        languages: Language labels seen in training.
        codewords: Code matrix of +1 and -1, indexed by language and bit.
        weights: Log ratio of n-gram frequency between the +1 and -1 classes, indexed by bit and bucket.
        calibration: Per-bit slope and intercept that convert a text's mean weight to log odds.
        reliability: Normalized decoding weights, indexed by language and bit.
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray
    reliability: np.ndarray

    def bit_odds(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds that each bit is +1, for each text."""
        means, n_letters = _mean_weights(texts, self.weights)
        slope, intercept = self.calibration.T
        return (means * slope + intercept) * (
            n_letters / (n_letters + _HALF_CONFIDENCE_BYTES)
        )[:, None]

    def decode(self, logits: np.ndarray) -> np.ndarray:
        """Return each text's language probabilities, as a softmax over negated weighted logistic losses."""
        pos_weights, neg_weights = (
            self.reliability * (self.codewords == sign) for sign in (1, -1)
        )
        losses = (
            np.logaddexp(0, -logits) @ pos_weights.T
            + np.logaddexp(0, logits) @ neg_weights.T
        ) * logits.shape[1]
        exp_scores = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def fit_language_model(
    labelled_df: DataFrame,
    *,
    calibration_texts: int = 500,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on the full text of every row that has a label and at least one letter.

    N-grams are counted over all such rows, including duplicates. Each bit's calibration and reliability
    are then estimated on a sample of at most `calibration_texts` times the number of languages.
    If no row qualifies, the model only predicts `und`.
    """
    spark = labelled_df.sparkSession
    limit_arrow_batch_size(spark)
    df = labelled_df.select(
        col(text_column).alias("text"), col(label_column).cast("string").alias("label")
    )
    df = df.filter(col("label").isNotNull() & _has_letter(col("text")))
    with scratch_scope():
        partial_counts = df.mapInArrow(
            _count_ngrams, "label string, bucket bigint, count bigint"
        )
        counts = materialize(
            partial_counts.groupBy("label", "bucket").agg(F.sum("count").alias("count"))
        )
        totals = counts.groupBy("label").agg(
            F.sum(when(col("bucket") == 0, col("count"))).alias("texts"),
            F.sum(when(col("bucket") > 0, col("count"))).alias("ngrams"),
        )
        label_rows = totals.orderBy("label").take(MAX_LANGUAGES + 1)
        if len(label_rows) > MAX_LANGUAGES:
            raise ValueError(
                f"{label_column} has over {MAX_LANGUAGES} values, which cannot all be languages."
            )
        labels = [row.label for row in label_rows] or [UNDETERMINED]
        codewords = make_codewords(len(labels))
        if len(labels) == 1:
            return LanguageModel(
                labels,
                codewords,
                np.zeros((0, _BUCKETS)),
                np.zeros((0, 2)),
                np.zeros((1, 0)),
            )
        language_rows = [
            (*row, label_id, codewords[label_id].tolist())
            for label_id, row in enumerate(label_rows)
        ]
        schema = (
            "label string, texts bigint, ngrams bigint, number int, codeword array<int>"
        )
        languages_df = broadcast(create_small_df(spark, language_rows, schema))
        weights = _bit_weights(counts.join(languages_df, "label"), codewords)

    label_ids, means = _calibration_sample(
        df.join(languages_df, "label"), weights, len(labels), calibration_texts
    )
    sample_weights = len(label_ids) / len(labels) / np.bincount(label_ids)[label_ids]
    calibration = np.array(
        [
            _fit_logistic(*bit, sample_weights)
            for bit in zip(means.T, codewords[label_ids].T)
        ]
    )
    n_correct = np.ones(codewords.shape)
    np.add.at(
        n_correct,
        label_ids,
        (means * calibration[:, 0] + calibration[:, 1]) * codewords[label_ids] > 0,
    )
    return LanguageModel(
        labels,
        codewords,
        weights,
        calibration,
        n_correct / n_correct.sum(axis=1, keepdims=True),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_margin: float = 0.2,
    text_column: str = "text",
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, and `ambiguous`, using only each row's full text.

    A text is ambiguous if the margin between its top two scores is below `min_margin`. A text that is
    null or has no letters is labelled `und`, scored 0 and flagged as ambiguous. Ties go to the language
    that sorts first. All rows are scored without a shuffle, and existing columns with these names are replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)
    labels = pa.array([*model.languages, UNDETERMINED])
    new_cols = ["lang_pred", "score", "ambiguous"]

    @arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        probs = np.pad(model.decode(model.bit_odds(texts)), ((0, 0), (0, 1)))
        is_undetermined = texts.is_null().to_numpy(zero_copy_only=False) | (
            model.languages == [UNDETERMINED]
        )
        probs[is_undetermined] = 0
        second, first = np.sort(probs, axis=1)[:, -2:].T
        label_ids = np.where(
            is_undetermined, len(model.languages), probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [labels.take(label_ids), first, first - second < min_margin], new_cols
        )

    text = col(text_column)
    return docs.select(
        *columns_except(docs, new_cols),
        inline(array(predict(when(_has_letter(text), text)))),
    )


def make_codewords(n_languages: int, n_trials: int = 64) -> np.ndarray:
    """Build an exhaustive code for a few languages; otherwise pick the best-separated of `n_trials` random codes."""
    n_bits = math.ceil(10 * math.log2(n_languages))
    if 2 ** (n_languages - 1) - 1 <= n_bits:
        return (
            2
            * (
                np.arange(1, 2 ** (n_languages - 1)) >> np.arange(n_languages)[:, None]
                & 1
            )
            - 1
        )
    balanced_code = np.tile(np.resize([1.0, -1.0], n_languages)[:, None], n_bits)
    rng = np.random.default_rng(0)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(n_trials))
    return min(codes, key=lambda code: np.triu(code @ code.T + n_bits, 1).max()).astype(
        np.int64
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _iter_ngram_chunks(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Iterate over the concatenated texts in cache-sized chunks, regardless of text length.

    Yields the slice of texts in the chunk, their start offsets within it, a mask of letter bytes, and
    the hash bucket for each n-gram length and byte position. N-grams without letters hash to bucket 0.
    """
    lowered = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
    padded = pc.binary_join_element_wise(_PADDING, lowered, "")
    offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.frombuffer(padded.buffers()[2], np.uint8, offsets[-1])
    for start in range(0, len(data), _CHUNK_BYTES):
        length = min(_CHUNK_BYTES, len(data) - start)
        letters = np.pad(
            _LETTER_BYTES.take(data[start : start + length + len(_PADDING)]),
            (0, len(_PADDING)),
        )
        window = sum(
            letters[pos : pos + length] << 8 * pos for pos in range(max(_ORDERS))
        )
        buckets = [
            (window & 256**order - 1) * factor >> 32 - _BUCKET_BITS
            for order, factor in _ORDERS.items()
        ]
        text_slice = slice(
            np.searchsorted(offsets, start, "right") - 1,
            np.searchsorted(offsets, start + length),
        )
        yield text_slice, np.maximum(offsets[text_slice] - start, 0), letters[
            :length
        ] > 0, np.array(buckets, np.intp)


def _mean_weights(
    texts: pa.Array, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's per-bit n-gram weight sums divided by its letter byte count, along with that count."""
    sums = np.zeros((len(weights), len(texts)))
    n_letters = np.zeros(len(texts))
    for text_slice, starts, is_letter, buckets in _iter_ngram_chunks(texts):
        n_letters[text_slice] += np.add.reduceat(is_letter, starts, dtype=np.int32)
        for bit_sums, bit_weights in zip(sums, weights):
            bit_sums[text_slice] += np.add.reduceat(
                bit_weights.take(buckets, mode="wrap").sum(axis=0), starts
            )
    return (sums / np.maximum(n_letters, 1)).T, n_letters


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each batch's n-grams by label and bucket. Bucket 0 has no language signal, so it stores the text count."""
    for batch in batches:
        for label in batch["label"].unique():
            texts = batch["text"].filter(pc.equal(batch["label"], label))
            counts = sum(
                np.bincount(buckets.ravel(), minlength=_BUCKETS)
                for *_, buckets in _iter_ngram_chunks(texts)
            )
            counts[0] = len(texts)
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "label": pa.repeat(label, len(nonzero)),
                    "bucket": nonzero,
                    "count": counts[nonzero],
                }
            )


def _bit_weights(counts: DataFrame, codewords: np.ndarray) -> np.ndarray:
    """Compute Naive Bayes weights for each bit, weighting the languages within a class equally."""

    def class_freq(bit: int, sign: int) -> Column:
        freqs = when(
            col("codeword")[bit] == sign, col("count") / col("ngrams")
        ).otherwise(0)
        return F.sum(freqs) / int((codewords[:, bit] == sign).sum()) + _SMOOTHING

    n_bits = codewords.shape[1]
    log_ratios = array(
        *(
            log(class_freq(bit, 1) / class_freq(bit, -1)).cast("float")
            for bit in range(n_bits)
        )
    )
    table = (
        counts.filter(col("bucket") > 0)
        .groupBy("bucket")
        .agg(log_ratios.alias("ratios"))
        .toArrow()
    )
    weights = np.zeros((n_bits, _BUCKETS), np.float32)
    weights[:, table["bucket"].to_numpy()] = as_matrix(table["ratios"], n_bits).T
    return weights


def _calibration_sample(
    df: DataFrame, weights: np.ndarray, n_languages: int, n_per_language: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return label ids and mean weights for a sample of distinct texts, balanced across languages."""

    @arrow_udf("array<float>")
    def mean_weights_udf(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _mean_weights(texts, weights)[0].astype(np.float32).ravel(),
            [len(weights)] * len(texts),
        )

    sampled_df = df.withColumn("lot", seeded_fraction(0, "text") * col("texts")).filter(
        col("lot") < n_per_language
    )
    sample = (
        sampled_df.withColumn("means", mean_weights_udf("text"))
        .groupBy("lot", "number")
        .agg(F.min("means").alias("means"))
        .orderBy("lot", "number")
        .limit(n_per_language * n_languages)
        .toArrow()
    )
    return sample["number"].to_numpy(), as_matrix(sample["means"], len(weights)).astype(
        float
    )


def _fit_logistic(
    values: np.ndarray, labels: np.ndarray, weights: np.ndarray, n_iter: int = 25
) -> np.ndarray:
    """Fit a logistic slope and intercept with damped Newton steps, regularized towards 1 and 0 to stay finite."""
    inputs = np.column_stack([values, np.ones(len(values))])
    prior = np.array([1.0, 0.0])
    coefs = np.zeros(2)
    for _ in range(n_iter):
        probs = (1 + np.tanh(inputs @ coefs / 2)) / 2
        gradient = inputs.T @ (weights * (probs - (labels > 0))) + coefs - prior
        hessian = inputs.T * (weights * probs * (1 - probs)) @ inputs + np.eye(2)
        coefs -= np.linalg.solve(hessian, gradient) / 2
    return coefs
