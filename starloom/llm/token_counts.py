"""Count byte-pair encoding (BPE) tokens without materialising them.

Each word starts as a linked list with one symbol per byte. Mergeable adjacent pairs are kept in a
min-heap, and the lowest-ranked pair is popped and merged until none remain. The token count is the
initial number of symbols minus the number of merges, which takes `O(n log n)` time for a word of
`n` bytes.

No shuffle is needed. Each task deduplicates the words in a batch and keeps a bounded cache of
counts for short words. The `tokenizers` package is used only for normalisation and
pre-tokenization, not for merging.
"""

import json
import re
import string
from collections.abc import Callable
from functools import cached_property, partial
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starloom.llm.arrays import sizes_to_offsets
from starloom.llm.tasks import Columns, with_computed_columns
from starloom.llm.texts import Texts

_MAX_CACHED_WORDS = 340_000
_MAX_CACHED_WORD_LENGTH = 48
_BYTES_PER_BATCH = 4 * 2**20


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for each full `text`, without adding BOS or EOS tokens.

    `tokenizer_file` must define a byte-level BPE tokenizer that splits words at spaces, in the
    `tokenizers` JSON format. A special token that appears in a text counts as one token. Null texts
    are treated as empty and invalid UTF-8 bytes as U+FFFD. Rows are counted independently and are
    not deduplicated.
    """
    counter = TokenCounter(Path(tokenizer_file).read_text(encoding="utf-8"))
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(counter)
    schema = "n_bytes long, n_tokens long"
    return with_computed_columns(
        docs, partial(_count, broadcast_counter), ["text"], schema, _BYTES_PER_BATCH
    )


def count_bpe_tokens(
    symbols: list[str | None], ranks: dict[tuple[str, str], int]
) -> int:
    """Count the symbols left after merging pairs by rank, leftmost first. Mutates `symbols`."""
    num_symbols = len(symbols)
    get_rank = ranks.get
    heap = [
        (r, i) for i, r in enumerate(map(get_rank, pairwise(symbols))) if r is not None
    ]
    heapify(heap)
    # One sentinel terminates both ends of the linked list, since index -1 also refers to it.
    symbols.append(None)
    next_idx = list(range(1, num_symbols + 2))
    prev_idx = list(range(-1, num_symbols))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_idx[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        num_merges += 1
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        successor = next_idx[left] = next_idx[right]
        prev_idx[successor] = left
        if (rank := get_rank((symbols[prev_idx[left]], merged))) is not None:
            heappush(heap, (rank, prev_idx[left]))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return num_symbols - num_merges


class TokenCounter:
    """Counts tokens per word for a given tokenizer definition.

    `ends_word` is a byte lookup table that flags the ASCII punctuation that never shares a token
    with a preceding letter.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _require_supported(config)
        model = config["model"]
        tokenizer = Tokenizer.from_str(tokenizer_json)
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )
        self.ends_word = np.zeros(256, bool)
        for char in set(string.punctuation) - set("".join(special_tokens)):
            self.ends_word[ord(char)] = (
                len(self._splitter.pre_tokenize_str(f"a{char}")) == 2
            )

    @cached_property
    def words(self) -> "_Memo":
        """Cached token counts, keyed by the word's UTF-8 bytes including its leading space."""
        return _Memo(self._count_word)

    @cached_property
    def _pieces(self) -> "_Memo":
        return _Memo(self._count_piece)

    def _count_word(self, word: bytes) -> int:
        segments = self._special.split(word.decode(errors="replace"))
        count = len(segments) - 1
        for text in segments:
            if self._normalizer is not None:
                text = self._normalizer.normalize_str(text)
            for piece, _ in self._splitter.pre_tokenize_str(text):
                count += self._pieces[piece]
        return count

    def _count_piece(self, piece: str) -> int:
        return count_bpe_tokens([*piece[:-1], piece[-1] + self._word_end], self._ranks)


class _Memo(dict):
    """A bounded, two-generation cache of a function's results for recently used short keys."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function, self._older = function, {}

    def __missing__(self, key: bytes | str) -> int:
        value = self._older.pop(key, None)
        if value is None:
            value = self._function(key)
        if len(self) >= _MAX_CACHED_WORDS:
            self._older = dict(self)
            self.clear()
        if len(key) <= _MAX_CACHED_WORD_LENGTH:
            self[key] = value
        return value


def _require_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer_json = json.dumps(config["pre_tokenizer"])
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "ignore_merges",
        "byte_fallback",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or '"ByteLevel"' not in pre_tokenizer_json
        or '"add_prefix_space": true' in pre_tokenizer_json
        or any(
            " " in token["content"]
            or any(token[flag] for flag in unsupported_flags)
            or (token["normalized"] and config["normalizer"])
            for token in config["added_tokens"]
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _count(counter: Broadcast, column: pa.Array) -> Columns:
    texts = Texts.of(column)
    # Splitting before a space next to a visible ASCII character is safe: no token spans that point.
    is_visible = (texts.data > 0x20) & (texts.data < 0x7F)
    is_boundary = np.zeros(len(texts.data) + 1, bool)
    is_boundary[1:-2] = (texts.data[1:-1] == 0x20) & (is_visible[:-2] | is_visible[2:])
    is_letter = (texts.data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter[:-1] & counter.value.ends_word[texts.data[1:]]
    is_boundary[texts.offsets] = True
    words = Texts(texts.data, np.flatnonzero(is_boundary))
    encoded = words.to_arrow().dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    counts = np.fromiter(
        map(counter.value.words.__getitem__, unique_words), np.int64, len(unique_words)
    )
    prefix_sums = sizes_to_offsets(counts[encoded.indices.to_numpy()])
    totals = np.diff(prefix_sums[np.searchsorted(words.offsets, texts.offsets)])
    return {"n_bytes": texts.sizes, "n_tokens": totals}
