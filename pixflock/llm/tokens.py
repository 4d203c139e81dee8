"""Run public BPE tokenizers in Spark tasks. The ``tokenizers`` library does all encoding, once per distinct word."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pixflock.llm import arrays
from pixflock.workers import kept_between_tasks

REMEMBERED_WORDS = 500_000
# Pre-tokenizer pattern for BPE vocabularies with end-of-word markers. Matches never contain whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# A plain word is Latin-1 letters plus optional trailing punctuation. Every supported tokenizer splits the two.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD = re.compile(f"( ?[{_LETTERS}]+)([.,;:!?]*)")
_NON_PLAIN_CHAR = re.compile(f"[^{_LETTERS}.,;:!?]")


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read the tokenizer definition from the JSON file ``name`` in ``folder`` (default: ``$TOKENIZER_DIR``).

    Raises ``ValueError`` unless the tokenizer is known never to look past the whitespace after a word.
    """
    definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )
    if not _supports_wordwise_encoding(json.loads(definition)):
        raise ValueError(
            f"{name} may form tokens across words, so its texts cannot be encoded in parts"
        )
    return definition


class Encoder:
    """Encodes texts exactly as ``tokenizers`` does, with a bounded cache of token ids per word."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self._merge = self.tokenizer.model.tokenize
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self._plain_forms = (
            self._forms()
            if all(_NON_PLAIN_CHAR.search(token.content) for token in added_tokens)
            else None
        )

    def encode(self, text: arrays.TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text's ids."""
        split_offsets = find_split_offsets(text)
        words = arrays.TextBuffer(text.data, split_offsets).column().dictionary_encode()
        distinct_words = (
            words.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        encoded = arrays.TextBuffer.of(
            pa.array(self._ids_of(distinct_words), pa.large_binary()).take(
                words.indices
            )
        )
        return (
            encoded.data.view(np.uint32),
            encoded.bounds[split_offsets.searchsorted(text.bounds)] // 4,
        )

    @cached_property
    def spellings(self) -> pa.Array:
        """The decoded bytes of each token id in a byte-level vocabulary."""
        # Printable bytes map to themselves; the rest map, in order, to code points starting at 256.
        escaped_bytes = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        byte_decoder = {256 + index: byte for index, byte in enumerate(escaped_bytes)}
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        token_bytes = (
            (
                token.encode()
                if token_id in added_tokens
                else token.translate(byte_decoder).encode("latin-1")
            )
            for token_id, token in enumerate(tokens)
        )
        return pa.array(token_bytes, pa.large_binary())

    @cached_property
    def widths(self) -> np.ndarray:
        """The decoded byte length of each token id."""
        return np.diff(arrays.TextBuffer.of(self.spellings).bounds)

    def _ids_of(self, words: list[str]) -> list[bytes]:
        if len(self._known) > REMEMBERED_WORDS:
            # Frequent words tend to appear early, so evict the newest cache entries.
            self._known = dict(islice(self._known.items(), REMEMBERED_WORDS * 2 // 3))
        cached_ids = map(self._known.get, words)
        return [
            self._learn(word) if ids is None else ids
            for word, ids in zip(words, cached_ids)
        ]

    def _learn(self, word: str) -> bytes:
        """Encode and cache a new word. Plain words go directly to the BPE model, which is three times as fast."""
        plain_match = self._plain_forms and _PLAIN_WORD.fullmatch(word)
        if not plain_match:
            ids = array(
                "I", self.tokenizer.encode(word, add_special_tokens=False).ids
            ).tobytes()
        elif plain_match[2]:
            ids = b"".join(
                [
                    self._known.get(part) or self._learn(part)
                    for part in plain_match.groups()
                ]
            )
        else:
            ids = array(
                "I",
                [token.id for token in self._merge(word.translate(self._plain_forms))],
            ).tobytes()
        self._known[word] = ids
        return ids

    def _forms(self) -> list[str]:
        """Return the normalized, pre-tokenized form of each Latin-1 character."""
        normalize = (
            self.tokenizer.normalizer.normalize_str
            if self.tokenizer.normalizer is not None
            else str
        )
        splits = (
            self.tokenizer.pre_tokenizer.pre_tokenize_str(normalize(chr(code)))
            for code in range(256)
        )
        return ["".join(part for part, _ in split) for split in splits]


@kept_between_tasks
def encoder_for(definition: str) -> Encoder:
    """Return this worker's cached encoder. Spark provides the parallelism, so tokenizer threading defaults to off."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def find_split_offsets(text: arrays.TextBuffer) -> np.ndarray:
    """Return byte offsets where splitting preserves tokenization: text boundaries and whitespace that ends a word."""
    data = text.data
    can_split = np.append(text.spaces(), True)
    can_split[1:] &= data > 32
    # In UTF-8, non-ASCII whitespace starts with byte C2 if it has two bytes, or E1 to E3 if it has three.
    can_split[2:] &= data[:-1] != 0xC2
    can_split[3:] &= data[:-2] - np.uint8(0xE1) > 2
    can_split[text.bounds] = True
    return np.flatnonzero(can_split)


def pack_token_ids(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack groups of token ids into a binary column of little-endian uint32, the format trainers memory-map."""
    return arrays.TextBuffer(
        ids.astype("<u4", copy=False).view(np.uint8), 4 * bounds
    ).column()


def _supports_wordwise_encoding(config: dict) -> bool:
    def get_steps(section: str, list_key: str) -> list[dict]:
        return (
            config[section].get(list_key, [config[section]]) if config[section] else []
        )

    normalizers = get_steps("normalizer", "normalizers")
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    byte_level_steps = [
        step
        for step in pre_tokenizers
        if step["type"] == "ByteLevel" and not step["add_prefix_space"]
    ]
    added_tokens = config["added_tokens"]
    matches_whitespace = (
        token["lstrip"]
        or token["rstrip"]
        or token["content"].split() != [token["content"]]
        for token in added_tokens
    )
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and all(step in (_WORD_SPLIT, *byte_level_steps) for step in pre_tokenizers)
        and (
            _WORD_SPLIT in pre_tokenizers
            or any(step["use_regex"] for step in byte_level_steps)
        )
        and not any(matches_whitespace)
        and not config["model"].get("dropout")
    )
