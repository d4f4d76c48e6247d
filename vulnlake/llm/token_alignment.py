"""Aligning two tokenizers over a corpus, to distil across them or to swap a model's vocabulary.

A is a byte-level tokenizer and encodes a space and the text; B is a SentencePiece model, which adds
that space itself. Neither uses special tokens. The byte offsets at which a token of each ends cut
the tokens into *groups*, and every token of A is *linked* with every token of B in its group.

A text has no tokens if it is null or empty, or if the bytes of either side's tokens are not the
space and the text, as with U+2581 or malformed UTF-8. Every row is a document, even a repeated one.
See :mod:`vulnlake.llm.documents` for the other rules.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_type

from vulnlake.llm.documents import (
    cache_per_worker,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from vulnlake.llm.token_spans import TokenAligner, Alignment, TokenLinks
from vulnlake.operators.joins import skew_join
from vulnlake.session import materialize

# What can be returned of an alignment: the type of each form, and how it is made.
OUTPUT_COLUMNS = {
    "n_a": ("long", lambda aligned: aligned.token_counts(0)),
    "n_b": ("long", lambda aligned: aligned.token_counts(1)),
    "n_groups": ("long", Alignment.group_counts),
    "n_links": ("long", Alignment.link_counts),
    "a_ids": ("array<int>", lambda aligned: aligned.tokens(0)[0]),
    "a_groups": ("array<int>", lambda aligned: aligned.tokens(0)[1]),
    "b_ids": ("array<int>", lambda aligned: aligned.tokens(1)[0]),
    "b_groups": ("array<int>", lambda aligned: aligned.tokens(1)[1]),
    "notation": ("string", Alignment.notation),
    "links": ("binary", Alignment.packed_links),
}
COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")

_SCORE_COLUMN_TYPES = {"n_best": "long", "count_sum": "long"}

# A task works on about so many bytes at a time, and adds up its counts of pairs at so many.
_BYTES_PER_BATCH = 2 << 20
_COUNTS_PER_BATCH = 1_000_000


def align_documents(
    docs: DataFrame,
    a_file: str | Path,
    b_file: str | Path,
    forms: Sequence[str] = tuple(OUTPUT_COLUMNS),
) -> DataFrame:
    """Add the alignment of each text in some :data:`FORMS`.

    The IDs come with the number of each token's group, from 0. ``notation`` looks like
    ``a1,a2|b1;a3|b2,b3``. ``links`` is what :func:`count_links` and :func:`score_links` read; store
    it, and the texts are tokenized only once.

    Args:
        docs: The corpus.
        a_file: The ``.json`` file of A.
        b_file: The ``.model`` file of B.
        forms: The columns to add.
    """
    files = Path(a_file).read_text(encoding="utf-8"), Path(b_file).read_bytes()
    aligner = cache_per_worker(docs, files, TokenAligner)

    def describe(texts: pa.Array) -> list:
        aligned = aligner().align(texts)
        return [OUTPUT_COLUMNS[form][1](aligned) for form in forms]

    kinds = {form: OUTPUT_COLUMNS[form][0] for form in forms}
    return with_struct_fields(
        docs, _apply_in_batches(describe, kinds, text_or_empty().cast("binary"))
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """A dictionary between the vocabularies: how many ``documents`` link an ``a_id`` to a ``b_id``.

    A pair ``is_best`` if no other of its ``a_id`` has more. The result is materialised.
    """

    def tally(held: list[pa.StructArray]) -> list[pa.RecordBatch]:
        by_pair = pa.Table.from_struct_array(pa.chunked_array(held)).group_by(
            "values", False
        )
        totals = by_pair.aggregate([("counts", "sum")]).select(["values", "counts_sum"])
        return totals.rename_columns(["pair", "documents"]).to_batches()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for packed in _slice_batches(batch.column(0) for batch in batches):
            held.append(pc.value_counts(TokenLinks(packed).once_per_text()))
            if sum(map(len, held)) >= _COUNTS_PER_BATCH:
                yield from tally(held)
                held = []
        if held:
            yield from tally(held)

    pair = F.col("pair")
    counts = (
        aligned.select("links")
        .mapInArrow(count, "pair long, documents long")
        .groupBy(
            F.shiftright(pair, TokenLinks.ID_BITS).cast("int").alias("a_id"),
            (pair % 2**TokenLinks.ID_BITS).cast("int").alias("b_id"),
        )
        .agg(F.sum("documents").alias("documents"))
    )
    # A window holds at most one row for each entry of B's vocabulary.
    highest = F.max("documents").over(Window.partitionBy("a_id"))
    return materialize(counts.withColumn("is_best", F.col("documents") == highest))


def score_links(
    aligned: DataFrame, dictionary: DataFrame, max_broadcast_pairs: int = 2_000_000
) -> DataFrame:
    """Add how well each row's ``links`` agree with a dictionary from :func:`count_links`.

    ``n_best`` counts the links whose pair is best, and ``count_sum`` adds up the documents of each
    link's pair. A pair that the dictionary lacks has none. A dictionary with more than
    ``max_broadcast_pairs`` is joined instead of broadcast, with the same result.
    """
    pair = F.shiftleft(F.col("a_id").cast("long"), TokenLinks.ID_BITS) + F.col("b_id")
    dictionary = dictionary.select(pair.alias("pair"), "is_best", "documents")
    if dictionary.count() > max_broadcast_pairs:
        return _score_links_with_join(aligned, dictionary)
    # A last row of zeros is where the search for a pair beyond all others ends.
    columns = [
        np.append(each, 0) for each in dictionary.toArrow().sort_by("pair").columns
    ]
    table = aligned.sparkSession.sparkContext.broadcast(columns)

    def score(packed: pa.Array) -> list[np.ndarray]:
        links, (known, *measures) = TokenLinks(packed), table.value
        encoded = pc.dictionary_encode(links.pairs)
        pairs = encoded.dictionary.to_numpy()
        numbers = encoded.indices.to_numpy()
        places = known[:-1].searchsorted(pairs)
        return [
            links.sums((each[places] * (known[places] == pairs))[numbers])
            for each in measures
        ]

    return with_struct_fields(
        aligned, _apply_in_batches(score, _SCORE_COLUMN_TYPES, F.col("links"))
    )


def _score_links_with_join(aligned: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rows with the same links are scored once, under a digest of those."""
    digest = F.unhex(F.md5("links")).alias("digest")
    kinds = {"pair": "array<long>", "copies": "array<long>"}
    listed = _apply_in_batches(
        lambda packed: TokenLinks(packed).lists(), kinds, F.col("links")
    )
    links = (
        aligned.select(digest, F.inline(F.array(listed)))
        .select("digest", F.posexplode(F.arrays_zip(*kinds)))
        .distinct()
        .select("digest", "col.*")
    )
    sums = F.struct(
        F.sum(F.when(F.col("is_best"), F.col("copies"))).alias("n_best"),
        F.sum(F.col("copies") * F.col("documents")).alias("count_sum"),
    )
    found = skew_join(links, dictionary, "pair").groupBy("digest").agg(sums)
    places = [f"column_{at}" for at in range(len(aligned.columns))]
    keyed = aligned.select(digest, "*").toDF("digest", *places)
    name = unique_column_name(aligned, "sums")
    joined = (
        skew_join(keyed, found, "digest", "left")
        .drop("digest")
        .toDF(*aligned.columns, name)
    )
    or_zeros = F.struct(
        *(F.zeroifnull(F.col(name)[each]).alias(each) for each in _SCORE_COLUMN_TYPES)
    )
    return with_struct_fields(joined, or_zeros).drop(name)


def _slice_batches(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for values in batches:
        shares = np.cumsum(pc.binary_length(values).to_numpy()) // _BYTES_PER_BATCH
        starts = np.flatnonzero(np.diff(shares, prepend=-1))
        for start, stop in itertools.pairwise([*starts, len(values)]):
            yield values[start:stop]


def _apply_in_batches(
    compute: Callable[[pa.Array], list], kinds: dict[str, str], data: Column
) -> Column:
    """A struct of the columns that ``compute`` makes of binary values."""
    kind = StructType.fromDDL(", ".join(f"{name} {ddl}" for name, ddl in kinds.items()))
    arrow_kind = to_arrow_type(kind)

    def over(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in _slice_batches(batches):
            yield pa.StructArray.from_arrays(compute(values), list(kinds)).cast(
                arrow_kind
            )

    return F.arrow_udf(over, kind)(data)
