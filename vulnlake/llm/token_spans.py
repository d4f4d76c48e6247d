"""Token span alignment between a byte-level tokenizer (A) and a SentencePiece model (B).

Both libraries report token spans at character granularity only. When several tokens share a
character, A includes it in every token's span, while B gives all but the last token an empty span.
These spans serve as coarse boundaries. Boundaries within a character are recovered by subtracting
the tokens' byte lengths from them.

Aligned tokens are stored as bit-packed *codes*, ordered by group with A's tokens before B's. A code
is the token ID followed by two flag bits: one for tokens from B, and one for the last token of its
side in the group.
"""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from vulnlake.llm.arrays import concatenated_ranges

_PADDING = b" a"
_REMEMBERED_WORDS = 750_000
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 500
_LOW_32_BITS_MASK = 0xFFFFFFFF


class TokenLinks:
    """Token links for a batch of texts, decoded from their packed binary format.

    Each distinct pair in a text is packed into one long holding A's ID, B's ID and the link count.
    If the count overflows its field, the pair gets extra entries that each hold the maximum count.
    """

    ID_BITS = 20
    _COUNT_BITS = 63 - 2 * ID_BITS
    _FULL = 2**_COUNT_BITS - 1

    def __init__(self, packed: pa.Array) -> None:
        offsets, data = _get_buffers(packed.cast(pa.large_binary()))
        entries = np.frombuffer(data[offsets[0] : offsets[-1]], "<i8")
        self.pairs, self._copies = entries >> self._COUNT_BITS, entries & self._FULL
        self._sizes = np.diff(offsets) // 8

    @classmethod
    def pack(cls, pairs: np.ndarray, copies: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Pack pairs and their link counts, where ``sizes`` is the number of pairs per text."""
        overflow_counts, remainders = np.divmod(copies, cls._FULL)
        entry_offsets = _sizes_to_offsets(overflow_counts + 1)
        entries = np.repeat(
            pairs << cls._COUNT_BITS | cls._FULL, overflow_counts + 1
        ).astype("<i8")
        entries[entry_offsets[:-1]] -= cls._FULL - remainders
        return _build_binary_array(
            8 * entry_offsets[_sizes_to_offsets(sizes)], pa.py_buffer(entries)
        )

    def once_per_text(self) -> np.ndarray:
        """Return the pairs, deduplicated within each text."""
        return self.pairs[self._copies < self._FULL]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` (one per entry of ``pairs``) for each text, weighted by link count."""
        return np.diff(
            _sizes_to_offsets(values * self._copies)[_sizes_to_offsets(self._sizes)]
        )

    def lists(self) -> list[pa.Array]:
        """Return each text's entries as two list arrays: pairs and link counts."""
        return [_lists(self.pairs, self._sizes), _lists(self._copies, self._sizes)]


class Alignment:
    """A batch of aligned texts. Results are computed once per distinct word where possible.

    Args:
        texts: The word indices of each text.
        words: The codes of each word.
        code_strings: The notation of each code, a token ID followed by its delimiter.
    """

    def __init__(
        self, texts: pa.Array, words: pa.Array, code_strings: pa.Array
    ) -> None:
        self._texts = texts
        self._words = words
        self._spellings = code_strings
        self._codes = words.values.to_numpy()

    def token_counts(self, side: int) -> np.ndarray:
        """Return the number of tokens per text for tokenizer A (0) or B (1)."""
        return self._per_text(
            self._codes & 2 == 2 * side, self._words.offsets.to_numpy()
        )

    def group_counts(self) -> np.ndarray:
        """Return the number of groups per text."""
        return self._per_text(self._codes & 3 == 3, self._words.offsets.to_numpy())

    def tokens(self, side: int) -> tuple[pa.Array, pa.Array]:
        """Return one side's token IDs and their group indices for each text."""
        codes = self._words.take(self._texts.values).flatten().to_numpy()
        side_codes = codes[codes & 2 == 2 * side]
        sizes = self.token_counts(side)
        group_indices = _sizes_to_offsets(side_codes & 1)[:-1] - np.repeat(
            _sizes_to_offsets(self.group_counts())[:-1], sizes
        )
        return _lists(side_codes >> 2, sizes), _lists(group_indices, sizes)

    def notation(self) -> pa.Array:
        """Format each text's alignment as ``a1,a2|b1;a3|b2,b3``."""
        code_strings = self._spellings.take(self._codes)
        words = _concat_ranges(code_strings, self._words.offsets.to_numpy())
        texts = _concat_ranges(
            words.take(self._texts.values), self._texts.offsets.to_numpy()
        )
        return pc.binary_slice(texts, 0, -1)

    def link_counts(self) -> np.ndarray:
        """Return the number of links per text."""
        return self._per_text(*self._links[1:])

    def packed_links(self) -> pa.Array:
        """Serialize each text's links in the format read by :class:`TokenLinks`."""
        pairs, copies, offsets = self._links
        parent_indices = pc.list_parent_indices(self._texts).to_numpy()
        text_word_keys, word_counts = np.unique(
            parent_indices << 32 | self._texts.values.to_numpy(), return_counts=True
        )
        starts = offsets[:-1][text_word_keys & _LOW_32_BITS_MASK]
        stops = offsets[1:][text_word_keys & _LOW_32_BITS_MASK]
        link_indices = concatenated_ranges(starts, stops)
        sizes = stops - starts
        keys = (
            np.repeat(text_word_keys >> 32 << 2 * TokenLinks.ID_BITS, sizes)
            | pairs[link_indices]
        )
        order = keys.argsort()
        run_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
        totals = np.add.reduceat(
            (copies[link_indices] * np.repeat(word_counts, sizes))[order], run_starts
        )
        text_indices, distinct_pairs = np.divmod(
            keys[order[run_starts]], 4**TokenLinks.ID_BITS
        )
        return TokenLinks.pack(
            distinct_pairs,
            totals,
            np.bincount(text_indices, minlength=len(self._texts)),
        )

    @cached_property
    def _links(self) -> tuple[np.ndarray, ...]:
        """The linked pairs, their counts, and each word's offset into those arrays.

        In a long run of one character, the tokenizers may never share a boundary. Identical tokens
        in a group are therefore counted first, and the counts multiplied to avoid enumerating the
        full cross product.
        """
        group_ids = _sizes_to_offsets(self._codes & 3 == 3)
        keys = group_ids[:-1] << 32 | self._codes >> 2
        is_b = self._codes & 2 != 0
        (a_keys, a_counts), (b_keys, b_counts) = (
            np.unique(keys[side_mask], return_counts=True)
            for side_mask in (~is_b, is_b)
        )
        b_offsets = _sizes_to_offsets(np.bincount(b_keys >> 32))
        starts = b_offsets[:-1][a_keys >> 32]
        stops = b_offsets[1:][a_keys >> 32]
        sizes = stops - starts
        b_indices = concatenated_ranges(starts, stops)
        pairs = (
            np.repeat((a_keys & _LOW_32_BITS_MASK) << TokenLinks.ID_BITS, sizes)
            | b_keys[b_indices] & _LOW_32_BITS_MASK
        )
        offsets = _sizes_to_offsets(sizes)[
            a_keys.searchsorted(group_ids[self._words.offsets.to_numpy()] << 32)
        ]
        copies = np.repeat(a_counts, sizes) * b_counts[b_indices]
        return pairs, copies, offsets

    def _per_text(self, values: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        word_totals = np.diff(_sizes_to_offsets(values)[word_offsets])
        prefix_sums = _sizes_to_offsets(word_totals[self._texts.values.to_numpy()])
        return np.diff(prefix_sums[self._texts.offsets.to_numpy()])


class TokenAligner:
    """Aligns texts for a pair of tokenizers, loaded from the contents of their files.

    The constructor checks whether either tokenizer can produce tokens that cross word boundaries.
    If neither can, each word is tokenized once and cached. Otherwise each text is treated as a
    single word.

    Raises:
        ValueError: A is not a byte-level tokenizer, or a vocabulary has over a million entries.
    """

    def __init__(self, file_contents: tuple[str, bytes]) -> None:
        config = json.loads(file_contents[0])
        if (config["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError("the first tokenizer must be a byte-level one")
        # Disable the post-processor, which could trim spaces from the token spans.
        minimal_config = config | dict.fromkeys(
            ["truncation", "padding", "post_processor"]
        )
        self._a = Tokenizer.from_str(json.dumps(minimal_config))
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=file_contents[1])
        self._a_bytes, self._b_bytes = _get_byte_level_vocab(
            self._a
        ), _get_sentencepiece_vocab(self._b)
        ids = range(max(len(self._a_bytes), len(self._b_bytes)))
        if len(ids) > 2**TokenLinks.ID_BITS:
            raise ValueError("a vocabulary is too large")
        code_strings = [
            b"%d%c" % (token_id, delimiter) for token_id in ids for delimiter in b",|,;"
        ]
        self._spellings = pa.array(code_strings, pa.large_binary())
        has_multiword_piece = len(_words(self._b_bytes).values) > len(self._b_bytes)
        self._is_cut = _respects_word_boundaries(config) and not has_multiword_piece
        self._memo: dict[bytes, bytes] = {}

    def align(self, texts: pa.Array) -> Alignment:
        """Align each space-prefixed text. Empty or lossily tokenized texts yield no words."""
        binary_texts = texts.cast(pa.large_binary())
        prefixed_texts = pc.binary_replace_slice(binary_texts, 0, 0, b" ")
        words = (
            _words(prefixed_texts)
            if self._is_cut
            else _lists(prefixed_texts, np.ones(len(prefixed_texts), int))
        )
        encoded = words.values.dictionary_encode()
        offsets = words.offsets.to_numpy()
        word_codes = self._packed(encoded.dictionary)
        sizes = np.fromiter(map(len, word_codes), np.int64, len(word_codes)) // 4
        word_indices = encoded.indices.to_numpy()
        word_counts = np.diff(offsets)
        is_valid = np.logical_and.reduceat((sizes > 0)[word_indices], offsets[:-1])
        is_valid &= pc.binary_length(binary_texts).to_numpy() > 0
        return Alignment(
            _lists(
                word_indices[np.repeat(is_valid, word_counts)], word_counts * is_valid
            ),
            _lists(np.frombuffer(b"".join(word_codes), np.int32), sizes),
            self._spellings,
        )

    def _packed(self, distinct_words: pa.LargeBinaryArray) -> list[bytes]:
        """Return the packed codes of each word, using the cache where possible.

        The newest cache entries are evicted first, because frequent words tend to be seen early.
        """
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        word_codes = list(map(self._memo.get, words))
        cache_misses = np.array(
            [index for index, codes in enumerate(word_codes) if codes is None], int
        )
        # A text's last word may end in whitespace, and would merge with the next word in a batch.
        offsets, buffer = _get_buffers(distinct_words)
        data = np.frombuffer(buffer, np.uint8)
        ends = offsets[cache_misses + 1]
        is_batchable = _is_non_whitespace(data[ends - 2], data[ends - 1]) & self._is_cut
        # The same applies to words ending in U+2581, which B treats as a space.
        is_batchable &= ~pc.ends_with(distinct_words, "\u2581").to_numpy(
            zero_copy_only=False
        )[cache_misses]
        batches = itertools.batched(
            cache_misses[is_batchable].tolist(), _WORDS_PER_CALL
        )
        for indices in (*batches, *cache_misses[~is_batchable, None].tolist()):
            if len(self._memo) >= _REMEMBERED_WORDS:
                for _ in range(len(self._memo) - _REMEMBERED_WORDS * 4 // 5):
                    self._memo.popitem()
            for index, codes in zip(
                indices, self._align_words([words[index] for index in indices])
            ):
                word_codes[index] = codes
                if len(words[index]) <= _MAX_CACHED_WORD_LENGTH:
                    self._memo[words[index]] = codes
        return word_codes

    def _align_words(self, words: Sequence[bytes]) -> list[bytes]:
        """Compute the packed codes of each word with a single call to each tokenizer."""
        # Prefix words that cannot start a text with a dummy word, whose tokens are dropped later.
        prefixes = [b"" if word[:1] == b" " != word else _PADDING for word in words]
        padded_words = [
            (prefix + word).decode(errors="replace")
            for prefix, word in zip(prefixes, words)
        ]
        text = "".join(padded_words)
        offsets = np.flatnonzero(
            np.frombuffer(text.encode() + b" ", np.uint8) & 0xC0 != 0x80
        )
        boundaries = offsets[_sizes_to_offsets(list(map(len, padded_words)))]
        word_spans = np.stack(
            [boundaries[:-1] + list(map(len, prefixes)), boundaries[1:]], axis=1
        )

        (a_ids, a_ends), (b_ids, b_ends) = self._a_tokens(
            text, offsets
        ), self._b_tokens(text)
        packed = _codes(a_ids, a_ends, b_ids, b_ends).tobytes()
        a_ranges, b_ranges = (
            ends.searchsorted(word_spans, "right") for ends in (a_ends, b_ends)
        )
        word_codes = [
            packed[start:stop] for start, stop in (4 * (a_ranges + b_ranges)).tolist()
        ]
        expected = pa.array(words, pa.large_binary())
        for vocab, ids, ranges in (
            (self._a_bytes, a_ids, a_ranges),
            (self._b_bytes, b_ids, b_ranges),
        ):
            decoded = _concat_ranges(vocab.take(ids), ranges.ravel())[::2]
            for index in pc.indices_nonzero(
                pc.not_equal(decoded, expected)
            ).to_pylist():
                word_codes[index] = b""
        return word_codes

    def _a_tokens(
        self, text: str, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._a.encode(text, add_special_tokens=False)
        ids, (starts, ends) = np.array(encoding.ids, np.int32), _to_span_array(
            encoding.offsets
        )
        is_exact = np.append(ends[:-1] <= starts[1:], True)
        return ids, _refine_end_offsets(
            offsets[ends], is_exact, self._a_bytes.take(ids)
        )

    def _b_tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return B's token IDs and their end offsets in bytes.

        B adds the prefix space itself and excludes it from its byte offsets. The offset mapping has
        the same spans as the model's result proto, without allocating an object per piece.
        """
        mapping = self._b.encode(text[1:].encode(), return_type="offset_mapping")
        ids, (starts, ends) = np.array(mapping["ids"], np.int32), _to_span_array(
            mapping["offsets"]
        )
        is_exact = np.append((starts < ends)[:-1], True)
        return ids, _refine_end_offsets(ends + 1, is_exact, self._b_bytes.take(ids))


def _words(texts: pa.LargeBinaryArray) -> pa.LargeListArray:
    """Split each text into words where the byte-level regex splits regardless of context.

    Splits occur before a space or line feed that follows non-whitespace, and before a period or
    comma that follows an ASCII letter.
    """
    offsets, buffer = _get_buffers(texts)
    data = np.frombuffer(buffer, np.uint8, offsets[-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    for delimiters, can_split_after in (
        (b" \n", _is_non_whitespace),
        (b".,", _is_ascii_letter),
    ):
        positions = np.flatnonzero(
            (data[2:] == delimiters[0]) | (data[2:] == delimiters[1])
        )
        is_boundary[positions + 2] = can_split_after(
            data[positions], data[positions + 1]
        )
    is_boundary[offsets] = False
    boundaries = np.flatnonzero(is_boundary)
    insert_indices = boundaries.searchsorted(offsets)
    return _lists(
        _build_binary_array(np.insert(boundaries, insert_indices, offsets), buffer),
        np.diff(insert_indices) + 1,
    )


def _is_non_whitespace(earlier: np.ndarray, last: np.ndarray) -> np.ndarray:
    # Every non-ASCII whitespace character has one of these as its second-to-last UTF-8 byte.
    return (last > ord(" ")) & (
        (last < 0x80) | ~np.isin(earlier, (0x80, 0x81, 0x9A, 0xC2))
    )


def _is_ascii_letter(_: np.ndarray, last: np.ndarray) -> np.ndarray:
    return (last | 0x20 >= ord("a")) & (last | 0x20 <= ord("z"))


def _to_span_array(pairs: Iterable[tuple[int, int]]) -> np.ndarray:
    return np.fromiter(itertools.chain.from_iterable(pairs), np.int64).reshape(-1, 2).T


def _refine_end_offsets(
    coarse_ends: np.ndarray, is_exact: np.ndarray, tokens: pa.Array
) -> np.ndarray:
    """Compute each token's end as the next exact end offset minus the intervening token bytes."""
    cumulative_lengths = np.cumsum(pc.binary_length(tokens).to_numpy())
    exact_indices = np.flatnonzero(is_exact)
    next_exact = exact_indices[exact_indices.searchsorted(np.arange(len(tokens)))]
    return coarse_ends[next_exact] - (
        cumulative_lengths[next_exact] - cumulative_lengths
    )


def _codes(
    a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray
) -> np.ndarray:
    ends = np.concatenate([a_ends, b_ends])
    is_boundary = np.bincount(ends) > 1
    group_ids = (np.cumsum(is_boundary) - is_boundary)[ends]
    codes = np.concatenate([a << 2, b << 2 | 2]) | is_boundary[ends]
    return codes[group_ids.argsort(kind="stable")].astype(np.int32)


def _respects_word_boundaries(config: dict) -> bool:
    """Return whether the tokenizer splits on the byte-level regex with no prior preprocessing."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and all(token["special"] for token in config["added_tokens"])
    )


def _get_byte_level_vocab(tokenizer: Tokenizer) -> pa.Array:
    """Return the raw bytes of each token, indexed by ID.

    Byte-level vocabularies map printable bytes to themselves, and all others to U+0100 and above.
    """
    unprintable_bytes = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    code_point_to_byte = dict(enumerate(unprintable_bytes, 0x100))
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    token_bytes = [
        token.translate(code_point_to_byte).encode("latin-1", "replace")
        for token in tokens
    ]
    return pa.array(token_bytes, pa.large_binary())


def _get_sentencepiece_vocab(model: SentencePieceProcessor) -> pa.Array:
    def get_piece_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        is_text = not (model.is_control(token_id) or model.is_unknown(token_id))
        return piece.replace("\u2581", " ").encode() if is_text else b""

    return pa.array(
        map(get_piece_bytes, range(model.get_piece_size())), pa.large_binary()
    )


def _sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def _lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(_sizes_to_offsets(sizes), values)


def _concat_ranges(
    strings: pa.LargeBinaryArray, boundaries: np.ndarray
) -> pa.LargeBinaryArray:
    """Concatenate the strings between consecutive boundaries. Zero-copy, as they are contiguous."""
    offsets, buffer = _get_buffers(strings)
    return _build_binary_array(offsets[boundaries], buffer)


def _get_buffers(strings: pa.LargeBinaryArray) -> tuple[np.ndarray, pa.Buffer]:
    _, offsets, data = strings.buffers()
    return np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset), data


def _build_binary_array(offsets: np.ndarray, data: pa.Buffer) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), data]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
