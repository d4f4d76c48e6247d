"""Linear-time byte-level BPE encoding, and decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: running BPE on the pair's bytes yields the same two tokens (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). The encoder therefore never replays the merges over a
piece. It takes the longest matching token and backtracks to shorter ones on an incompatible pair.
"""

from __future__ import annotations

import base64
import io
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from operator import add
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnlake.llm.documents import apply_text_udf, cache_per_worker, with_struct_fields
from vulnlake.llm.pretokens import BYTE_LEVEL_PATTERN, BoundedCache, build_pretokenizer

_NO_RANK = 2**31
_RESULT_TYPES = {"token_ids": "array<int>", "packed_ids": "binary", "decoded": "binary"}


@dataclass(frozen=True)
class Vocabulary:
    """Tokens stored as Latin-1 strings (one character per byte) so the automaton can search them.

    Attributes:
        ranks: Each token's ID. Lower ranks are merged first.
        packed: Each token's ID as four little-endian bytes.
        shorter: Each token's longest proper prefix that is also a token; empty for a single byte.
        automaton: Aho-Corasick automaton that finds all tokens within a piece in one pass.
    """

    ranks: dict[str, int]
    packed: dict[str, bytes]
    shorter: dict[str, str]
    automaton: ahocorasick.Automaton


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode_documents(
    docs: DataFrame,
    ranks: dict[bytes, int],
    output_cols: Sequence[str] = ("token_ids",),
    pattern: str = BYTE_LEVEL_PATTERN,
) -> DataFrame:
    """Encode each match of ``pattern`` separately, without special tokens, and add ``output_cols``.

    - ``token_ids``: the list of IDs.
    - ``packed_ids``: the IDs as little-endian 32-bit integers, the format that trainers read.
    - ``decoded``: the bytes that the IDs decode to, for checking the round trip in the same pass.

    A null or empty text has no tokens, malformed UTF-8 is replaced with U+FFFD, and ``doc_id`` is
    not read. See :mod:`vulnlake.llm.documents` for the shared conventions.

    Raises:
        ValueError: The vocabulary is missing a single-byte token, so it cannot encode every text.
    """
    fields = ", ".join(f"{name}: {_RESULT_TYPES[name]}" for name in output_cols)
    pretokenize = build_pretokenizer(pattern)

    def build_encoder(broadcast_data: tuple[dict, dict]) -> Callable[[bytes], tuple]:
        tables, byte_ranks = broadcast_data
        piece_cache = BoundedCache(make_piece_encoder(Vocabulary(**tables)))
        decode = decoder(byte_ranks)
        converters = {
            "token_ids": np.asarray,
            "packed_ids": np.ndarray.tobytes,
            "decoded": decode,
        }

        def encode(text: bytes) -> tuple:
            buffer = io.BytesIO()
            buffer.writelines(
                map(piece_cache.__getitem__, pretokenize(text.decode(errors="replace")))
            )
            ids = np.frombuffer(buffer.getvalue(), "<i4")
            return tuple(converters[name](ids) for name in output_cols)

        return encode

    encoder_factory = cache_per_worker(
        docs, (vars(build_vocabulary(ranks)), ranks), build_encoder
    )
    return with_struct_fields(
        docs, apply_text_udf(f"struct<{fields}>", encoder_factory)
    )


def decode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` to bytes and add the result as ``decoded``.

    The result is null if the array is null or contains a null or unknown ID.
    """
    broadcast_ranks = docs.sparkSession.sparkContext.broadcast(ranks)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode = decoder(broadcast_ranks.value)
        for batch in batches:
            texts = (
                decode(ids.values.to_numpy()) if ids.is_valid else None for ids in batch
            )
            yield pa.array(texts, pa.binary())

    non_null_ids = F.when(
        ~F.exists("token_ids", F.isnull), F.col("token_ids").cast("array<int>")
    )
    decoded = F.arrow_udf(decode_batches, "binary")(non_null_ids)
    return with_struct_fields(docs, F.struct(decoded.alias("decoded")))


def decoder(ranks: dict[bytes, int]) -> Callable[[np.ndarray], bytes | None]:
    """Build a function that decodes 32-bit IDs to bytes, or returns None if any ID is unknown."""
    tokens_by_id = {rank: token for token, rank in ranks.items()}
    unknown_id = max(tokens_by_id, default=-1) + 1
    tokens = pa.array(
        [tokens_by_id.get(rank) for rank in range(unknown_id + 1)], pa.binary()
    )

    def decode(ids: np.ndarray) -> bytes | None:
        # Viewed as unsigned, negative IDs are out of range and get clamped to the unknown ID too.
        pieces = tokens.take(np.minimum(ids.view(np.uint32), unknown_id))
        if pieces.null_count:
            return None
        return pieces.buffers()[2][: pieces.total_values_length].to_pybytes()

    return decode


def build_vocabulary(byte_ranks: dict[bytes, int]) -> Vocabulary:
    """Build the encoder's lookup tables from token ranks."""
    ranks = {
        token.decode("latin-1"): rank for token, rank in byte_ranks.items() if token
    }
    if any(chr(byte) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary needs a token for every single byte")
    automaton = ahocorasick.Automaton()
    longest_prefix = {}
    for token in ranks:
        automaton.add_word(token, (len(token) - 1, token))
        prefixes = (token[:length] for length in range(len(token) - 1, 0, -1))
        longest_prefix[token] = next(
            (prefix for prefix in prefixes if prefix in ranks), ""
        )
    automaton.make_automaton()
    packed = {token: rank.to_bytes(4, "little") for token, rank in ranks.items()}
    return Vocabulary(ranks, packed, longest_prefix, automaton)


def make_piece_encoder(vocabulary: Vocabulary) -> Callable[[str], bytes]:
    """Build a function that encodes one pre-token to packed IDs.

    Every prefix of a piece has exactly one valid encoding. A position with no valid next token is
    therefore a dead end however it is reached, and is never retried. This bounds the work
    to O(piece length * maximum token length).
    """
    packed = vocabulary.packed
    longest_prefix = vocabulary.shorter
    iter_matches = vocabulary.automaton.iter
    compatible = BoundedCache(lambda pair: _are_compatible(*pair, vocabulary.ranks))

    def encode(pretoken: str) -> bytes:
        piece = pretoken.encode().decode("latin-1")
        if piece in packed:
            return packed[piece]
        size = len(piece)
        # Matches are ordered by end position, so the longest match at each start is written last.
        longest_match = [""] * (size + 1)
        for last_pos, (offset, token) in iter_matches(piece):
            longest_match[last_pos - offset] = token
        tokens, dead_ends = [""], bytearray(size + 1)
        pos, token = 0, longest_match[0]
        while pos < size:
            end = pos + len(token)
            if not dead_ends[end] and compatible[tokens[-1], token]:
                tokens.append(token)
                pos, token = end, longest_match[end]
            elif not (token := longest_prefix[token]):
                dead_ends[pos] = True
                token = tokens.pop()
                pos -= len(token)
        # Avoid bytes.join, which would use an extra 80 bytes per token on a long piece.
        buffer = io.BytesIO()
        buffer.writelines(map(packed.__getitem__, filter(None, tokens)))
        return buffer.getvalue()

    return encode


def _are_compatible(left: str, right: str, ranks: dict[str, int]) -> bool:
    """Check whether BPE on ``left + right`` yields the same tokens. An empty ``left`` is ignored."""
    parts = list(left + right)
    pair_ranks = [ranks.get(pair, _NO_RANK) for pair in map(add, parts, parts[1:])]
    while (min_rank := min(pair_ranks, default=_NO_RANK)) != _NO_RANK:
        merge_pos = pair_ranks.index(min_rank)
        parts[merge_pos] += parts.pop(merge_pos + 1)
        del pair_ranks[merge_pos]
        for i in range(max(merge_pos - 1, 0), min(merge_pos + 1, len(pair_ranks))):
            pair_ranks[i] = ranks.get(parts[i] + parts[i + 1], _NO_RANK)
    return parts == ([left, right] if left else [right])
