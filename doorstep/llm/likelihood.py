"""Document scoring with a gated recurrent (GRU) language model trained on the corpus.

A document's tokens are its words, with A-Z lowercased, plus one end token. The network's vocabulary
holds the frequent words and the end token. All other words map to one out-of-vocabulary (OOV) symbol,
whose probability is split by their smoothed counts in the full training corpus. The model therefore
has the same support as the unigram model, so the two scores are comparable.

Training uses parameter averaging (McDonald, Hall and Mann, 2010): in each round, every task trains on
its own partition, starting from shared weights, and the results are averaged before the next round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    when,
)

from doorstep.llm.batches import limit_arrow_batch_size, to_list_array, split_words
from doorstep.llm.columns import pack_row, seeded_fraction
from doorstep.llm.gru import END_SYMBOL, Network, GruConfig
from doorstep.llm.skew import most_frequent, salted_join
from doorstep.sources.scratch import materialize

SMOOTHING = 0.1

# The end token is counted as the empty word. Symbol ids are ordered: end token, OOV, then vocabulary words by rank.
_END_WORD = ""
_OTHER, _FIRST_NAMED = 1, 2

_MAX_LISTED_WORD_BYTES = 64

# A batch needs one time step per word of its longest text, so larger batches cost less per word.
_BATCH_MEGABYTES = 8


@dataclass(frozen=True)
class Lexicon:
    """Training token statistics that are sent to every task.

    Attributes:
        words: The most frequent words, in descending order of frequency.
        counts: The count of each word.
        named: The number of top words in the network's vocabulary.
        documents: The number of training documents, which equals the number of end tokens.
        tokens: The number of training tokens.
        distinct: The number of distinct training tokens.
    """

    words: pa.Array
    counts: np.ndarray
    named: int
    documents: int
    tokens: int
    distinct: int

    @property
    def smoothed_tokens(self) -> float:
        """The sum of the smoothed counts, including a pseudocount for one unknown word."""
        return self.tokens + SMOOTHING * (self.distinct + 1)

    def symbol_shares(self) -> np.ndarray:
        """Return each symbol's unigram probability."""
        counts = (
            np.concatenate([[self.documents, 0], self.counts[: self.named]]) + SMOOTHING
        )
        counts[_OTHER] = max(
            SMOOTHING, counts[_OTHER] + self.smoothed_tokens - counts.sum()
        )
        return counts / counts.sum()

    def ranks(self, words: pa.DictionaryArray) -> np.ndarray:
        """Return each word's index in the lexicon, or the lexicon size if it is missing."""
        return (
            pc.index_in(words.dictionary, self.words)
            .fill_null(len(self.words))
            .to_numpy()[words.indices]
        )

    def symbols(self, ranks: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Encode word ranks as symbol ids, adding an end token after each document of `lengths` words."""
        return np.insert(
            np.where(ranks < self.named, ranks + _FIRST_NAMED, _OTHER),
            np.cumsum(lengths),
            END_SYMBOL,
        )


@dataclass(frozen=True)
class RecurrentModel:
    """A trained model. `word_counts` is the materialized table of each training `word` and its `count`."""

    word_counts: DataFrame
    lexicon: Lexicon
    network: Network
    weights: np.ndarray


def fit_recurrent_model(
    docs: DataFrame,
    config: GruConfig = GruConfig(),
    *,
    named_words: int = 2_048,
    listed_words: int = 2**18,
    average_after: Sequence[float] = (0.05, 0.3),
    text_column: str = "text",
) -> RecurrentModel:
    """Count all tokens and train for one epoch. Null texts are treated as empty, and duplicate rows are included.

    Weights are averaged at each cumulative fraction of the documents in `average_after`, and at the end.
    The `listed_words` most frequent words are sent to every task. Other counts are looked up in a
    table, so this setting affects performance but not scores. If `docs` is empty, no token is
    known and both scores are 0 for every text.
    """
    limit_arrow_batch_size(docs.sparkSession, _BATCH_MEGABYTES)
    texts = docs.select(col(text_column).alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word string, count bigint")
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    lexicon = _build_lexicon(word_counts, named_words, max(listed_words, named_words))

    network = Network(lexicon.symbol_shares(), config)
    weights = network.first_weights()
    vocab = replace(
        lexicon,
        words=lexicon.words.take(np.arange(lexicon.named)),
        counts=lexicon.counts[: lexicon.named],
    )
    split_key = seeded_fraction(config.seed, "text")
    for low, high in pairwise([0.0, *average_after, 1.0]):
        weights = _train_and_average(
            texts.filter((split_key >= low) & (split_key < high)),
            vocab,
            network,
            weights,
        )
    return RecurrentModel(word_counts, lexicon, network, weights)


def score_texts(
    docs: DataFrame, model: RecurrentModel, *, text_column: str = "text"
) -> DataFrame:
    """Score each full text, replacing the text column with `n_tokens`, `n_known`, `base_score` and `score`.

    A token is known if it occurred in training. The scores are the text's log10 probabilities under the
    smoothed unigram and recurrent models, respectively. A null or empty text has only the end token. Rows
    are scored independently, including duplicates, and existing columns with these names are replaced.
    """
    limit_arrow_batch_size(docs.sparkSession, _BATCH_MEGABYTES)
    lexicon = model.lexicon
    network = model.network
    weights = model.weights

    @arrow_udf(
        "n_tokens bigint, n_known bigint, base_score double, gain double, unlisted array<string>"
    )
    def score_udf(texts: pa.Array) -> pa.Array:
        return _score_batch(texts, lexicon, network, weights)

    packed_row = pack_row(
        docs, [text_column, "n_tokens", "n_known", "base_score", "score"]
    )
    scored_df = docs.select(packed_row, inline(array(score_udf(text_column))))
    scored_df = materialize(
        scored_df.withColumn("row_no", monotonically_increasing_id())
    )

    # Words missing from the lexicon were scored as unknown. Correct the scores of those seen in training.
    unlisted_df = scored_df.select("row_no", explode("unlisted").alias("word"))
    corrections = (
        salted_join(unlisted_df, model.word_counts, "word", "row_no")
        .groupBy("row_no")
        .agg(
            count("*").alias("found"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("raised"),
        )
    )
    base_score = col("base_score") + coalesce("raised", lit(0.0))
    return scored_df.join(corrections, "row_no", "left").select(
        "row.*",
        "n_tokens",
        (col("n_known") + coalesce("found", lit(0))).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + col("gain")).alias("score"),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        words, _ = split_words(batch["text"])
        yield pa.record_batch(
            {"word": words.dictionary, "count": np.bincount(words.indices)}
        )
        yield pa.record_batch(
            {
                "word": pa.array([_END_WORD], words.dictionary.type),
                "count": [len(batch)],
            }
        )


def _build_lexicon(
    word_counts: DataFrame, named_words: int, listed_words: int
) -> Lexicon:
    end_count = when(col("word") == _END_WORD, col("count"))
    n_docs, n_tokens, n_distinct = word_counts.agg(
        F.sum(end_count), F.sum("count"), count("*")
    ).first()
    short_words = word_counts.filter(
        octet_length("word").between(1, _MAX_LISTED_WORD_BYTES)
    )
    top_words = most_frequent(short_words, "word", listed_words).toArrow()
    words = top_words["word"].combine_chunks()
    counts = top_words["count"].to_numpy()
    return Lexicon(
        words,
        counts,
        min(named_words, len(words)),
        n_docs or 0,
        n_tokens or 0,
        n_distinct,
    )


def _train_and_average(
    texts: DataFrame, lexicon: Lexicon, network: Network, weights: np.ndarray
) -> np.ndarray:
    """Train on each partition and average the resulting parameters, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = (split_words(batch["text"]) for batch in filter(len, batches))
        streams = (
            lexicon.symbols(lexicon.ranks(words), lengths)
            for words, lengths in tokenized
        )
        local_weights, n_tokens = network.train(weights, streams)
        if n_tokens:
            yield pa.record_batch({"tokens": [n_tokens], "weights": [local_weights]})

    averaged = (
        texts.mapInArrow(train_partition, "tokens bigint, weights array<float>")
        .select("tokens", posexplode("weights").alias("place", "weight"))
        .groupBy("place")
        .agg(
            (
                F.sum(col("weight").cast("double") * col("tokens")) / F.sum("tokens")
            ).alias("weight")
        )
        .toArrow()
    )
    return (
        averaged.sort_by("place")["weight"].to_numpy().astype(np.float32)
        if len(averaged)
        else weights
    )


def _score_batch(
    texts: pa.Array, lexicon: Lexicon, network: Network, weights: np.ndarray
) -> pa.StructArray:
    """Score a batch using only the lexicon's words. `gain` is the recurrent score minus the unigram score."""
    words, lengths = split_words(texts)
    ranks = lexicon.ranks(words)
    text_indices = np.repeat(np.arange(len(texts)), lengths)
    is_unlisted = ranks == len(lexicon.words)
    n_unlisted = np.bincount(text_indices[is_unlisted], minlength=len(texts))
    log_probs = np.log10(
        (np.append(lexicon.counts, [0, lexicon.documents]) + SMOOTHING)
        / lexicon.smoothed_tokens
    )

    symbols = lexicon.symbols(ranks, lengths)
    unigram_baseline = np.bincount(
        np.repeat(np.arange(len(texts)), lengths + 1), np.log(network.shares)[symbols]
    )
    columns = {
        "n_tokens": lengths + 1,
        "n_known": lengths - n_unlisted + (lexicon.documents > 0),
        "base_score": np.bincount(text_indices, log_probs[ranks], len(texts))
        + log_probs[-1],
        "gain": (
            network.log_likelihoods(weights, symbols, lengths + 1) - unigram_baseline
        )
        / math.log(10),
        "unlisted": to_list_array(
            words.filter(is_unlisted).dictionary_decode(), n_unlisted
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
