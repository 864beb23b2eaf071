"""Vectorized byte-level BPE tokenization for batches of text, using ragged arrays.

The distinct pre-tokens of a batch are concatenated into one symbol array. Each iteration merges the lowest-ranked pair
of every pre-token at once and drops pre-tokens with no merges left from the active set. The remaining symbols are the
output tokens.
"""

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from cartlens.llm.arrays import (
    to_binary_array,
    run_start_mask,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Contraction suffixes (after the apostrophe) that the byte-level pre-tokenizer regex keeps intact.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# One example per character class in the regex: letter, number and whitespace. Everything else is a fourth class.
_CHAR_CLASS_EXAMPLES = "a1\t"
_WHITESPACE_CLASS = _CHAR_CLASS_EXAMPLES.index("\t")
_NO_RANK = np.iinfo(np.uint32).max
_ID_BITS = 24


@dataclass(frozen=True)
class EncodedTexts:
    """A batch of tokenized texts, dictionary-encoded by pre-token."""

    tokens: np.ndarray
    token_offsets: np.ndarray
    pre_tokens: np.ndarray
    text_offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the token count of each text."""
        return np.diff(
            lengths_to_offsets(np.diff(self.token_offsets)[self.pre_tokens])[
                self.text_offsets
            ]
        )

    def ids(self) -> np.ndarray:
        """Return the concatenated token ids of all texts."""
        return self.tokens[
            concat_ranges(
                self.token_offsets[self.pre_tokens],
                np.diff(self.token_offsets)[self.pre_tokens],
            )
        ]


class ByteBpe:
    """Byte-level BPE tokenizer that produces the same ids as the ``tokenizers`` library, without adding special tokens.

    As in ``tokenizers``, a special token that appears in the input text is encoded as a single token.

    Args:
        path: a local ``tokenizer.json``; defaults to ``byte_bpe_50k.json`` in the ``TOKENIZER_DIR`` directory.

    Attributes:
        spellings: the bytes of each token, indexed by token id.

    Raises:
        ValueError: if the file configures anything other than plain byte-level BPE.
    """

    def __init__(self, path: str | None = None) -> None:
        spec = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
            ).read_bytes()
        )
        _validate_byte_bpe_spec(spec)
        vocab = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._pairs = pd.Index(
            [vocab[left] << _ID_BITS | vocab[right] for left, right in merges], "int64"
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self._specials = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        self._ascii_kinds = np.array(
            [_classify_char(chr(byte)) for byte in range(128)] + [0] * 128, np.uint8
        )

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        self._can_join = np.zeros((256, 256), bool)
        for left, right in merges:
            self._can_join[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
        id_to_bytes = {
            index: bytes(char_to_byte.get(char, 0) for char in token)
            for token, index in vocab.items()
        }
        id_to_bytes |= {index: content for content, index in self._specials.items()}
        self.spellings = [
            id_to_bytes.get(index, b"") for index in range(max(id_to_bytes) + 1)
        ]

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Tokenize a batch of texts, which must be non-null and valid UTF-8."""
        data, offsets = flatten_bytes(texts)
        special_starts, special_ends, special_ids = self._find_specials(texts, offsets)
        is_start = self._pre_token_starts(
            data, np.concatenate([offsets, special_starts, special_ends])
        )
        is_start[
            concat_ranges(special_starts + 1, special_ends - special_starts - 1)
        ] = False
        starts = np.flatnonzero(is_start)
        dict_array = to_binary_array(data, starts).dictionary_encode()
        tokens, token_offsets = self._merge(*flatten_bytes(dict_array.dictionary))

        pre_tokens = dict_array.indices.to_numpy().astype(np.int64)
        pre_tokens[np.searchsorted(starts, special_starts)] = len(
            dict_array.dictionary
        ) + np.arange(len(special_ids))
        return EncodedTexts(
            np.concatenate([tokens, special_ids.astype(np.int32)]),
            np.concatenate(
                [token_offsets, len(tokens) + 1 + np.arange(len(special_ids))]
            ),
            pre_tokens,
            np.searchsorted(starts, offsets),
        )

    def _merge(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges to concatenated pre-tokens and return the token ids and per-pre-token offsets."""
        # No token spans a byte pair that no merge joins, so splitting there safely shortens long pre-tokens.
        is_last = np.ones(len(data), bool)
        is_last[:-1] = ~self._can_join[data[:-1], data[1:]]
        is_last[offsets[1:] - 1] = True
        symbols = self._byte_ids[data]
        output_mask = np.ones(len(data), bool)
        active = np.arange(len(data))
        ranks = np.full(len(data), _NO_RANK, np.uint32)
        stale = np.flatnonzero(~is_last)
        while len(active):
            pairs = (
                symbols[active[stale]].astype(np.int64) << _ID_BITS
                | symbols[active[stale + 1]]
            )
            ranks[stale] = self._pairs.get_indexer(pairs).astype(np.uint32)
            lengths = np.diff(np.flatnonzero(is_last), prepend=-1)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, lengths_to_offsets(lengths)[:-1]), lengths
            )
            keep_mask = min_ranks != _NO_RANK
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == min_ranks))
            )

            symbols[active[merge_indices]] = self._merged_ids[ranks[merge_indices]]
            output_mask[active[merge_indices + 1]] = keep_mask[merge_indices + 1] = (
                False
            )
            is_last[merge_indices], ranks[merge_indices] = (
                is_last[merge_indices + 1],
                _NO_RANK,
            )
            merged = np.zeros(len(active), bool)
            merged[merge_indices] = True
            active = active[keep_mask]
            ranks = ranks[keep_mask]
            is_last = is_last[keep_mask]
            merged = merged[keep_mask]
            stale = np.flatnonzero((merged | np.roll(merged, -1)) & ~is_last)
        return symbols[output_mask], lengths_to_offsets(output_mask)[offsets]

    def _find_specials(self, texts: pa.Array, offsets: np.ndarray) -> np.ndarray:
        """Return the start offsets, end offsets and ids of special tokens, using leftmost-longest matching."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._specials, key=len, reverse=True)))
        )
        rows = {
            row
            for special in self._specials
            for row in np.flatnonzero(pc.match_substring(texts, special))
        }
        matches = [
            (
                offsets[row] + match.start(),
                offsets[row] + match.end(),
                self._specials[match[0]],
            )
            for row in rows
            for match in pattern.finditer(texts[row].as_buffer().to_pybytes())
        ]
        return np.array(matches, np.int64).reshape(-1, 3).T

    def _pre_token_starts(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token starts plus the end of the data. Pre-tokenization restarts at each boundary."""
        classes = self._kinds(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[boundaries] = True
        is_start = np.append(run_start_mask(classes), True) | is_boundary

        # Split off the last whitespace character before non-whitespace. A plain space joins the next pre-token.
        last_ws = np.flatnonzero(
            (classes[:-1] == _WHITESPACE_CLASS)
            & (classes[1:] != _WHITESPACE_CLASS)
            & ~is_boundary[1:-1]
        )
        is_start[last_ws[data[last_ws] == ord(" ")] + 1] = False
        while (is_continuation := data[last_ws] & 0xC0 == 0x80).any():
            last_ws -= is_continuation
        is_start[last_ws] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, byte in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[data[matches + offset] == byte]
            is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
        return is_start

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the UTF-8 character it belongs to."""
        classes = self._ascii_kinds[data]
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        inverse, unique_code_points = pd.factorize(code_points)
        class_lookup = np.array(
            [_classify_char(chr(code_point)) for code_point in unique_code_points],
            np.uint8,
        )
        classes[non_ascii] = np.repeat(
            class_lookup[inverse], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
        return classes


def _classify_char(char: str) -> int:
    """Classify a character by probing the ``tokenizers`` pre-tokenizer, as Unicode versions differ on newer letters."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    class_matches = [
        len(pre_tokenize(example + char)) == 1 for example in _CHAR_CLASS_EXAMPLES
    ]
    return [*class_matches, True].index(True)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in "aaaa"), starting with the first."""
    index = np.arange(len(positions))
    run_starts = np.maximum.accumulate(index * run_start_mask(positions - index))
    return positions[(index - run_starts) & 1 == 0]


def _byte_alphabet() -> list[str]:
    """Return the byte-to-Unicode table: visible Latin-1 bytes map to themselves, the rest count up from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible else next(fallback_code_points))
        for byte in range(256)
    ]


def _validate_byte_bpe_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )
