"""Learn document quality from pairwise preferences, and filter the corpus at a score quantile.

In the Bradley-Terry model, the probability that one document is preferred to another is the
logistic function of the difference of their strengths. Strength is linear in the text's features,
so training is a logistic regression on feature differences. It uses a bounded number of pairs.
Scoring and the quantiles cover every document, and no text is shuffled.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    lit,
    xxhash64,
)

from reelkeep.llm.batches import chunks
from reelkeep.llm.logistic import fit_logistic
from reelkeep.llm.quality_features import N_FEATURES, TextFeatureExtractor
from reelkeep.sources.tables import create_literal_df
from reelkeep.storage.scratch import Scratch, materialize

ACCEPTANCE_THRESHOLD = 0.3

_PENALTY_PER_PAIR = 0.01
_BINS_PER_UNIT = 256


@dataclass(frozen=True)
class Ranker:
    """A linear model that maps a text's features to its Bradley-Terry strength."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, preferences: DataFrame, max_pairs: int = 12_000
    ) -> Self:
        """Fit on at most ``max_pairs`` rows of ``preferences`` (``better_id``, ``worse_id``).

        Pairs with an unknown or null ID are ignored, and documents are deduplicated by ID. With no
        pairs, all texts get the same strength.
        """
        pairs_df = preferences.select("better_id", "worse_id").dropna()
        pairs = (
            pairs_df.orderBy(xxhash64(*pairs_df.columns), *pairs_df.columns)
            .limit(max_pairs)
            .toArrow()
        )
        ids = pa.table(
            {"doc_id": np.unique([column.to_numpy() for column in pairs.columns])}
        )
        train_df = docs.join(
            broadcast(docs.sparkSession.createDataFrame(ids)), "doc_id", "semi"
        )
        feature_table = (
            train_df.select("doc_id", _extract_features("text").alias("features"))
            .groupBy("doc_id")
            .agg(F.min("features").alias("features"))
            .toArrow()
        )
        features = np.frombuffer(
            b"".join(feature_table["features"].to_pylist()), np.float16
        )
        features = features.reshape(-1, N_FEATURES).astype(float)
        index_by_id = {
            doc_id: i for i, doc_id in enumerate(feature_table["doc_id"].to_pylist())
        }
        index_pairs = [
            (index_by_id[better], index_by_id[worse])
            for better, worse in zip(*pairs.to_pydict().values(), strict=True)
            if better in index_by_id and worse in index_by_id
        ]
        better, worse = np.array(index_pairs, np.intp).reshape(-1, 2).T
        penalty = _PENALTY_PER_PAIR * max(len(index_pairs), 1)
        return cls(
            fit_logistic(
                features[better] - features[worse], np.ones(len(index_pairs)), penalty
            )
        )

    def strength(self, text: Column | str) -> Column:
        """Compute the Bradley-Terry strength of ``text``, treating null as an empty string."""
        weights = self.weights

        @arrow_udf("double")
        def predict_strengths(texts: pa.Array) -> pa.Array:
            extractor = TextFeatureExtractor()
            chunk_strengths = [
                (extractor(chunk) * weights).sum(axis=1) for chunk in chunks(texts)
            ]
            return pa.array(np.concatenate([np.empty(0), *chunk_strengths]))

        return predict_strengths(text)


def build_preference_pairs(labels: DataFrame, max_labels: int = 12_000) -> DataFrame:
    """Pair documents of ``quality`` 1 with those of quality 0, from at most ``max_labels`` labels.

    Every sampled document appears in a pair, and at most ``max_labels`` pairs are returned.
    """
    sample = (
        _filter_valid_labels(labels)
        .orderBy(xxhash64("doc_id"), "quality")
        .limit(max_labels)
        .collect()
    )
    positives, negatives = (
        [row.doc_id for row in sample if row.quality == label] for label in (1, 0)
    )
    n_pairs = min(max_labels, len(positives) * len(negatives))
    permutation = np.random.default_rng(0).permutation(n_pairs).tolist()
    pairs = (
        (positives[i % len(positives)], negatives[j % len(negatives)])
        for i, j in enumerate(permutation)
    )
    return create_literal_df(
        labels.sparkSession, pairs, "better_id long, worse_id long"
    )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_labels: int = 12_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``strength``, ``score`` and ``accepted`` flag.

    The ranker is trained on pairs from at most ``max_labels`` rows of ``labels`` (``doc_id``,
    ``quality``). The lowest-scoring ``reject_share`` of all documents is rejected. By default that
    is the quantile that misclassifies the fewest labels. The score increases with strength from 0
    to 1 and equals `ACCEPTANCE_THRESHOLD` at the cutoff.

    Null texts are scored as empty strings. Identical texts, including duplicate rows, always get
    the same result: ties at the cutoff are accepted. Null labels are ignored, and every document
    is accepted unless both label classes are present.
    """
    ranker = Ranker.fit(docs, build_preference_pairs(labels, max_labels), max_labels)
    strength = col("strength")
    scored_df = materialize(
        docs.select("doc_id", ranker.strength("text").alias("strength")), "rated"
    )
    cutoff = _compute_strength_cutoff(scored_df, labels, reject_share)
    odds = exp(strength - cutoff) * (ACCEPTANCE_THRESHOLD / (1 - ACCEPTANCE_THRESHOLD))
    return scored_df.withColumns(
        {"score": 1 - 1 / (1 + odds), "accepted": strength >= cutoff}
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_labels: int = 12_000,
) -> DataFrame:
    """Return the rows of ``docs`` that `score_quality` accepts, with all their columns.

    Texts are scored a second time in the filter, which costs less than shuffling them for a join.
    """
    ranker = Ranker.fit(docs, build_preference_pairs(labels, max_labels), max_labels)
    strength = ranker.strength("text")
    with Scratch(docs.sparkSession, "strengths") as scratch:
        scored_df = scratch.save(docs.select("doc_id", strength.alias("strength")))
        return docs.filter(
            strength >= _compute_strength_cutoff(scored_df, labels, reject_share)
        )


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", "quality").dropna().filter(col("quality").isin(0, 1))


def _extract_features(text_col: str) -> Column:
    @arrow_udf("binary")
    def pack_features(texts: pa.Array) -> pa.Array:
        extractor = TextFeatureExtractor()
        rows = (
            row
            for chunk in chunks(texts)
            for row in extractor(chunk).astype(np.float16)
        )
        return pa.array([row.tobytes() for row in rows], pa.binary())

    return pack_features(text_col)


def _compute_strength_cutoff(
    scored_df: DataFrame, labels: DataFrame, reject_share: float | None
) -> float:
    """Return the strength at the chosen quantile of all documents.

    Features and weights are bounded, so the histogram collected to the driver has a bounded size.
    """
    votes_df = (
        _filter_valid_labels(labels)
        .groupBy("doc_id")
        .agg(F.sum(2 * col("quality") - 1).alias("vote"))
    )
    histogram = (
        scored_df.join(votes_df, "doc_id", "left")
        .groupBy(F.round(col("strength") * _BINS_PER_UNIT))
        .agg(count("*"), coalesce(F.sum("vote"), lit(0)))
        .collect()
    )
    if not histogram:
        return 0.0
    bins, counts, net_votes = np.array(sorted(histogram)).T
    if reject_share is None:
        # Rejecting a bin adds one error per positive label and removes one per negative label.
        # Break ties with the cutoff midway between the labels, which maximizes the margin.
        errors = net_votes.cumsum() - net_votes
        best_indices = np.flatnonzero(errors == errors.min())
        midpoint = (bins[max(best_indices[0] - 1, 0)] + bins[best_indices[-1]]) / 2
        cutoff_index = (
            best_indices[np.searchsorted(bins[best_indices], midpoint)]
            if best_indices[0]
            else 0
        )
    else:
        fractions_below = (counts.cumsum() - counts) / counts.sum()
        cutoff_index = np.searchsorted(fractions_below, reject_share, "right") - 1
    last_rejected_bin = (
        bins[cutoff_index - 1] if cutoff_index else bins[0] - _BINS_PER_UNIT
    )
    return float(last_rejected_bin + bins[cutoff_index]) / 2 / _BINS_PER_UNIT
