"""Toxicity scoring with a factorization machine over hashed word and stem features."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from vulnlake.llm.documents import document_key, apply_text_udf, with_struct_fields
from vulnlake.llm.factorization import (
    FactorizationMachine,
    TrainingConfig,
    fit_factorization_machine,
)
from vulnlake.llm.sampling import sample_by_hash
from vulnlake.llm.words import normalize_unicode
from vulnlake.session import materialize, release_materialized

# Stem words by truncating them to this many bytes, which needs no language-specific dictionary.
_STEM_BYTES = 6


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 8_000_000,
    training: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Train a toxicity model on a bounded sample of labelled documents, using only their full text.

    Labels are sampled in ``doc_id`` hash order. An example that exceeds the remaining term budget
    is skipped without excluding later ones. Labels with a null ID, a value other than 0 or 1, or no
    matching document are ignored. An ID with both labels counts as toxic, and an ID with several
    texts contributes only one. With no examples, every text gets the same score, below 0.5.

    Args:
        docs: The corpus.
        labels: Rows with ``doc_id`` and ``toxic``.
        max_examples: Maximum number of labels to sample.
        max_terms: Maximum sum of the examples' distinct term counts.
        training: Training hyperparameters.
    """
    valid_labels = materialize(
        labels.select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sampled_labels = sample_by_hash(
        valid_labels, "doc_id", max_examples, valid_labels.count()
    )
    terms = apply_text_udf("array<int>", lambda: hashed_terms)
    examples = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            F.xxhash64("doc_id").alias("draw"),
            "toxic",
            document_key(),
            terms.alias("terms"),
        )
        .groupBy("draw", "toxic")
        .agg(F.min_by("terms", "document").alias("terms"))
    )
    sizes = (
        examples.select("draw", F.size("terms").alias("size")).toArrow().sort_by("draw")
    )
    selected = sizes.filter(
        _greedy_fit_mask(sizes["size"].to_pylist(), max_terms)
    ).select(["draw"])
    selected_df = F.broadcast(docs.sparkSession.createDataFrame(selected))
    sample = examples.join(selected_df, "draw", "left_semi").toArrow().sort_by("draw")
    release_materialized(valid_labels, examples)
    term_arrays = [term_list.values.to_numpy() for term_list in sample["terms"]]
    return fit_factorization_machine(term_arrays, sample["toxic"].to_numpy(), training)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Add ``toxicity``: the probability, from 0 to 1, that the text would be labelled toxic.

    Null or empty text scores the same as text with no informative terms, and ``doc_id`` is not
    read. See :mod:`vulnlake.llm.documents` for the other conventions.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    def make_scorer() -> Callable[[bytes], tuple[float]]:
        predict_proba = FactorizationMachine(**broadcast_params.value).probability
        return lambda text: (predict_proba(hashed_terms(text)),)

    return with_struct_fields(
        docs, apply_text_udf("struct<toxicity: double>", make_scorer)
    )


def hashed_terms(text: bytes) -> np.ndarray:
    """Return the distinct 32-bit hashes of a text's words and stems, in ascending order.

    Stems let the model generalise to word forms that are absent from the training data.
    """
    terms = set(normalize_unicode(text).split())
    terms.update([word[:_STEM_BYTES] for word in terms if len(word) > _STEM_BYTES])
    hashes = np.sort(
        np.fromiter(map(xxh32_intdigest, terms), np.uint32, len(terms)).view(np.int32)
    )
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def _greedy_fit_mask(sizes: list[int], budget: int) -> np.ndarray:
    """Return a mask that greedily selects, in order, each size that fits the remaining budget."""
    mask = np.zeros(len(sizes), bool)
    for i, size in enumerate(sizes):
        if size <= budget:
            mask[i], budget = True, budget - size
    return mask
