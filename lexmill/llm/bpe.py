"""Byte-level BPE encoding and decoding with the vocabulary of a ``tokenizers`` JSON file.

Text is pre-tokenized into pieces, and each piece starts as a doubly linked list of its bytes. A
priority queue holds candidate merges by rank; stale entries are skipped when popped. This takes
O(n log n) time for a piece of n bytes. Decoding concatenates the vocabulary's byte strings.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from itertools import islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lexmill.llm.batches import PIECE_BYTES, Converter, convert_column
from lexmill.llm.columns import unique_column_name, text_or_empty
from lexmill.sources.filesystem import require_existing_path

# The byte-level pre-tokenizer regex, and the bytes that the byte-level alphabet maps to themselves.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Letters and numbers added in Unicode 17 and 18. The tokenizers library follows Unicode 16, so its
# pre-tokenizer treats them like punctuation.
POST_UNICODE_16_CHARS = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff3\U00016ff4-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2"
    "\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81"
    "\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2"
    "\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f"
)

PIECE_BATCH_SIZE = 1 << 16
MAX_CACHED_PIECES = 1 << 19
MAX_CACHED_PIECE_LENGTH = 64
NO_SYMBOL = -1


def _build_char_to_byte_map() -> dict[str, int]:
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    remapped = {chr(256 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in PRINTABLE_BYTES} | remapped


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        model.get("type") != "BPE",
        pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        config.get("normalizer"),
        *map(model.get, model_options),
        *[
            token.get(option)
            for token in config.get("added_tokens", [])
            for option in ("single_word", "lstrip", "rstrip")
        ],
    ]
    if any(unsupported):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the bytes of each token id, the id of each byte, and the merge rules.

    ``ranks[left]`` maps each id that can merge with ``left`` to the rank of that merge, and
    ``merged_ids`` maps a rank to the resulting id. ``ranks[NO_SYMBOL]``, the last entry, is empty.
    """

    strings: list[bytes]
    byte_ids: list[int]
    ranks: list[dict[int, int]]
    merged_ids: list[int]
    special_ids: dict[str, int]

    @classmethod
    def from_json(cls, json_text: str) -> Vocabulary:
        """Parse a tokenizer config, ignoring truncation, padding and post-processing settings."""
        config = json.loads(json_text)
        _require_plain_byte_level(config)
        token_to_id = config["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        special_ids = {
            token["content"]: token["id"] for token in config.get("added_tokens", [])
        }
        strings = [b""] * (max((token_to_id | special_ids).values()) + 1)
        for token, token_id in (token_to_id | special_ids).items():
            in_alphabet = all(char in char_to_byte for char in token)
            strings[token_id] = (
                bytes(map(char_to_byte.get, token)) if in_alphabet else token.encode()
            )
        ranks = [{} for _ in range(len(strings) + 1)]
        merged_ids = []
        for rank, merge in enumerate(config["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            ranks[token_to_id[left]][token_to_id[right]] = rank
            merged_ids.append(token_to_id[left + right])
        byte_ids = [
            token_to_id[char] for char in sorted(char_to_byte, key=char_to_byte.get)
        ]
        return cls(strings, byte_ids, ranks, merged_ids, special_ids)

    def merge_bytes(self, piece: bytes) -> list[int]:
        """Return the token ids of a piece, merging the lowest rank first and leftmost on ties."""
        symbols = [*map(self.byte_ids.__getitem__, piece), NO_SYMBOL]
        size = len(symbols)
        ranks = self.ranks
        merged_ids = self.merged_ids
        prev_index = list(range(-1, size - 1))
        next_index = list(range(1, size + 1))
        # Pack each entry into one integer that sorts by rank, then by the left symbol's position.
        queue = [
            rank * size + left
            for left in range(size - 2)
            if (rank := ranks[symbols[left]].get(symbols[left + 1])) is not None
        ]
        heapify(queue)
        while queue:
            rank, left = divmod(heappop(queue), size)
            right = next_index[left]
            if ranks[symbols[left]].get(symbols[right]) != rank:
                continue
            merged = merged_ids[rank]
            previous = prev_index[left]
            following = next_index[right]
            symbols[left], symbols[right] = merged, NO_SYMBOL
            next_index[left], prev_index[following] = following, left
            if (rank := ranks[symbols[previous]].get(merged)) is not None:
                heappush(queue, rank * size + previous)
            if (rank := ranks[merged].get(symbols[following])) is not None:
                heappush(queue, rank * size + left)
        return [symbol for symbol in symbols if symbol != NO_SYMBOL]


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """Read a vocabulary from any file system Spark supports. Executors do not need the file."""
    return Vocabulary.from_json(require_existing_path(spark, path).read_text())


class _PieceIdCache(dict):
    """Map pieces to their token ids packed as bytes, caching a bounded number of short pieces."""

    def __init__(self, vocabulary: Vocabulary):
        self._merge_bytes = vocabulary.merge_bytes

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self._merge_bytes(piece.encode())).tobytes()
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            if len(self) >= MAX_CACHED_PIECES:
                self.clear()
            self[piece] = packed
        return packed


def _iter_piece_batches(segment: str, pattern: regex.Pattern) -> Iterator[list[str]]:
    if len(segment) <= PIECE_BYTES:
        yield pattern.findall(segment, concurrent=False)
        return
    piece_iter = map(itemgetter(0), pattern.finditer(segment))
    while pieces := list(islice(piece_iter, PIECE_BATCH_SIZE)):
        yield pieces


def _restrict_to_unicode_16(pattern: str) -> regex.Pattern:
    """Compile the pattern with only Unicode 16 letters and numbers, which is slower to match."""
    for category in (r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(category, f"[{category}--[{POST_UNICODE_16_CHARS}]]")
    return regex.compile(pattern, regex.VERSION1)


def _make_encoder(vocabulary: Vocabulary) -> Converter:
    fast_pattern = regex.compile(PRETOKENIZE_PATTERN)
    unicode_16_pattern = _restrict_to_unicode_16(PRETOKENIZE_PATTERN)
    piece_cache = _PieceIdCache(vocabulary)
    special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
    special_pattern = regex.compile(
        f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
    )

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = array("i"), [0]
        new_chars_mask = pc.match_substring_regex(texts, f"[{POST_UNICODE_16_CHARS}]")
        for text, has_new_chars in zip(texts.to_pylist(), new_chars_mask.to_pylist()):
            for segment in special_pattern.split(text):
                if segment in vocabulary.special_ids:
                    ids.append(vocabulary.special_ids[segment])
                    continue
                for pieces in _iter_piece_batches(
                    segment, unicode_16_pattern if has_new_chars else fast_pattern
                ):
                    ids.frombytes(b"".join(map(piece_cache.__getitem__, pieces)))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), np.array(ids, np.int32)
        )

    return encode


def _make_decoder(vocabulary: Vocabulary) -> Converter:
    token_bytes = pa.array([*vocabulary.strings, b""])
    unknown_id = len(vocabulary.strings)

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = token_bytes.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = np.cumsum(
            [0, *id_lists.value_lengths().fill_null(0).to_numpy()], dtype=np.int32
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens), pa.scalar(b"")
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    return decode


def _make_round_trip_converter(vocabulary: Vocabulary) -> Converter:
    encode = _make_encoder(vocabulary)
    decode = _make_decoder(vocabulary)

    def convert(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], ["token_ids", "decoded"])

    return convert


def _broadcast_converter_factory(
    df: DataFrame,
    vocabulary: Vocabulary,
    make_converter: Callable[[Vocabulary], Converter],
) -> Callable[[], Converter]:
    broadcast_fields = df.sparkSession.sparkContext.broadcast(vars(vocabulary))
    return lambda: make_converter(Vocabulary(**broadcast_fields.value))


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column that encodes each row's full text, without a shuffle.

    No special tokens are added, but any that appear literally in a text get their ids. Null and
    empty texts have no tokens. All rows are kept, including duplicates, and empty input gives
    empty output.
    """
    factory = _broadcast_converter_factory(docs, vocabulary, _make_encoder)
    return docs.withColumn(
        "token_ids", convert_column(text_or_empty(text), factory, "array<int>")
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of each row's token ids, including special tokens.

    Null and unknown ids are skipped, a null array decodes to an empty string, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    factory = _broadcast_converter_factory(df, vocabulary, _make_decoder)
    decoded = convert_column(col(ids).cast("array<bigint>"), factory, "string")
    return df.withColumn("decoded", decoded)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Apply the equivalent of ``encode_texts`` and then ``decode_ids`` in a single Python UDF."""
    factory = _broadcast_converter_factory(docs, vocabulary, _make_round_trip_converter)
    result_col = unique_column_name(docs, "both")
    result_type = "struct<token_ids: array<int>, decoded: string>"
    return (
        docs.withColumn(
            result_col, convert_column(text_or_empty(text), factory, result_type)
        )
        .withColumns({name: col(result_col)[name] for name in ("token_ids", "decoded")})
        .drop(result_col)
    )
