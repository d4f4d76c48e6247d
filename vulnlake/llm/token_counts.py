"""Byte-level BPE token counting that skips encoding for most of the text.

Most pre-tokens in typical text encode to a single token. Vocabulary membership does not guarantee
this, because the merge rules may segment a string differently. Every vocabulary string is therefore
tokenized once before the job starts. Those that produce a single token are cached with a count of
one, and BPE only runs on the remaining pre-tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from vulnlake.llm.documents import apply_text_udf, with_struct_fields
from vulnlake.llm.pretokens import BoundedCache, build_pretokenizer

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and all other bytes to code
# points starting at 256.
_UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_UNPRINTABLE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}
_BYTE_TO_SYMBOL = "".join(
    chr(_UNPRINTABLE_TO_CODE_POINT.get(byte, byte)) for byte in range(256)
)
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in enumerate(_BYTE_TO_SYMBOL)}


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, matching the ``tokenizers`` library for a ``.json`` file.

    No special tokens are added, and there is no truncation or padding. A special token that appears
    in the text counts as one token, which is the library's default. Null and empty texts have zero
    bytes and tokens, malformed UTF-8 is decoded as U+FFFD, and ``doc_id`` is ignored. See
    :mod:`vulnlake.llm.documents` for the shared conventions.

    Raises:
        ValueError: The file does not define a plain byte-level BPE tokenizer.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    added_tokens_pattern = _build_added_tokens_pattern(json.loads(tokenizer_json))
    pretokenize = build_pretokenizer()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    single_token_counts = dict.fromkeys(get_single_token_strings(tokenizer), 1)
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, single_token_counts)
    )

    def build_counter() -> Callable[[bytes], tuple[int, int]]:
        tokenize = broadcast_state.value[0].model.tokenize
        known_counts = broadcast_state.value[1]
        count_cache = BoundedCache(
            lambda pretoken: len(tokenize(_to_byte_level_symbols(pretoken))),
            known_counts,
        )

        def count_bytes_and_tokens(text: bytes) -> tuple[int, int]:
            segments = added_tokens_pattern.split(text.decode(errors="replace"))
            num_bpe_tokens = sum(
                sum(map(count_cache.__getitem__, pretokenize(segment)))
                for segment in segments
            )
            return len(text), num_bpe_tokens + len(segments) - 1

        return count_bytes_and_tokens

    return with_struct_fields(
        docs, apply_text_udf("struct<n_bytes: long, n_tokens: long>", build_counter)
    )


def get_single_token_strings(tokenizer: Tokenizer) -> set[str]:
    """Return the vocabulary strings that are valid text and encode to a single token."""
    byte_level_tokens = (
        token for token in tokenizer.get_vocab() if _SYMBOL_TO_BYTE.keys() >= set(token)
    )
    texts = {
        bytes(map(_SYMBOL_TO_BYTE.get, token)).decode(errors="replace")
        for token in byte_level_tokens
    }
    tokenize = tokenizer.model.tokenize
    return {text for text in texts if len(tokenize(_to_byte_level_symbols(text))) == 1}


def _to_byte_level_symbols(text: str) -> str:
    return text.encode().decode("latin-1").translate(_BYTE_TO_SYMBOL)


def _build_added_tokens_pattern(config: dict) -> re.Pattern:
    """Build a regex for the added tokens, after validating that no other setting affects counts."""
    model = config["model"]
    added_tokens = config.get("added_tokens") or []
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_supported = (
        model.get("type") == "BPE"
        and not model.get("dropout")
        and config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_supported:
        raise ValueError(
            "only byte-level BPE without normalising or stripping can be counted"
        )
    longest_first = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
