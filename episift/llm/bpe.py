"""Byte-level BPE encoding and decoding, using a tokenizer file in the Hugging Face tokenizers format.

No shuffle is required. Each task processes its partition in chunks of a few megabytes, deduplicates
the words in each chunk, and applies merges using a single index of pair occurrences (:mod:`.pair_index`).
"""

import array
import itertools
import json
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from episift.llm.batches import iter_chunks, configure_arrow_batch_size, iter_values
from episift.llm.expressions import text_or_empty
from episift.llm.pair_index import MergeTable, merge_pairs

# Byte-level pre-tokenization pattern. Merges never cross word boundaries.
_WORD_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Always a word boundary. Splitting here first is cheap, and the pattern above then runs only on distinct pieces.
_PIECE_START_PATTERN = re.compile(r"(?= \S)")
_DECODE_BATCH_SIZE = 256


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the id of each byte, merges in rank order, special tokens, and the bytes for each id."""

    byte_ids: np.ndarray
    merges: np.ndarray
    special_ids: dict[str, int]
    spellings: pa.Array

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Read a tokenizer file. Raises ``ValueError`` unless it describes plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{path} does not describe a plain byte-level BPE tokenizer"
            )
        vocab = config["model"]["vocab"]
        byte_decoder = _build_byte_decoder()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        merges = np.array(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            np.int32,
        )
        merges = merges.reshape(-1, 3)
        merge_ranks = {
            merged: rank for rank, merged in enumerate(merges[:, 2].tolist())
        }
        out_of_order = (
            merge_ranks.get(part, -1) >= rank
            for rank, pair in enumerate(merges[:, :2].tolist())
            for part in pair
        )
        if len(merge_ranks) < len(merges) or any(out_of_order):
            raise ValueError(
                f"The merges of {path} must make each token once, and before they use it"
            )
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(byte_decoder.get, token))
            for token, token_id in vocab.items()
            if token not in special_ids
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        token_bytes = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )
        return cls(
            np.array([vocab[char] for char in byte_decoder], np.int32),
            merges,
            special_ids,
            token_bytes,
        )

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        special_tokens = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        piece_to_id = defaultdict(
            itertools.count(len(special_tokens)).__next__,
            zip(special_tokens, itertools.count()),
        )
        piece_ids, text_offsets = array.array("i"), [0]
        for text in texts:
            for index, part in enumerate(special_pattern.split(text)):
                piece_ids.extend(
                    map(
                        piece_to_id.__getitem__,
                        [part] if index % 2 else _PIECE_START_PATTERN.split(part),
                    )
                )
            text_offsets.append(len(piece_ids))
        encoded_specials = pa.array(
            [[self.special_ids[token]] for token in special_tokens],
            pa.list_(pa.int32()),
        )
        encoded_distinct = pa.concat_arrays(
            [
                encoded_specials,
                self._encode_pieces(list(piece_to_id)[len(special_tokens) :]),
            ]
        )
        encoded_pieces = encoded_distinct.take(np.asarray(piece_ids))
        return pa.ListArray.from_arrays(
            encoded_pieces.offsets.take(text_offsets), encoded_pieces.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text. Unknown and null ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        empty_token_id = len(self.spellings) - 1
        texts = []
        for start in range(0, len(token_ids), _DECODE_BATCH_SIZE):
            batch = token_ids.slice(start, _DECODE_BATCH_SIZE)
            ids = batch.flatten().fill_null(empty_token_id).to_numpy()
            offsets = np.append(0, np.cumsum(batch.value_lengths().fill_null(0)))
            tokens = self.spellings.take(
                np.where((ids >= 0) & (ids < empty_token_id), ids, empty_token_id)
            )
            joined = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
            texts.append(
                pa.array(
                    [text.decode(errors="replace") for text in joined.to_pylist()],
                    pa.string(),
                )
            )
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    def _encode_pieces(self, pieces: Sequence[str]) -> pa.ListArray:
        word_lengths = map(
            len,
            map(str.encode, itertools.chain.from_iterable(map(_pre_tokenize, pieces))),
        )
        word_ends = np.cumsum(np.fromiter(word_lengths, np.int64))
        piece_offsets = np.cumsum([0, *map(len, map(str.encode, pieces))])
        symbols = self.byte_ids[np.frombuffer("".join(pieces).encode(), np.uint8)]
        symbols = merge_pairs(symbols, word_ends, MergeTable(self.merges))
        token_starts = np.flatnonzero(symbols >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_starts, piece_offsets), symbols[token_starts]
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` for each full text. With ``round_trip``, also decode them into a ``decoded`` column.

    Special tokens are not inserted, but any that appear literally in a text are mapped to their ids. Null and
    empty texts produce no ids. Rows are encoded independently, including duplicates. Other columns are
    preserved unless they share a name with an output column, and empty input gives empty output.
    Like :func:`decode_texts`, this calls :func:`.batches.configure_arrow_batch_size`.
    """
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @F.arrow_udf("struct<token_ids: array<int>, decoded: string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_vocab = Vocabulary(**broadcast_vocab.value)
        for texts in iter_chunks(iter_values(batches)):
            ids = local_vocab.encode(texts)
            decoded = (
                local_vocab.decode(ids)
                if round_trip
                else pa.nulls(len(ids), pa.string())
            )
            yield pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

    output_columns = ["token_ids", "decoded"] if round_trip else ["token_ids"]
    encoded = docs.withColumn(
        "token_ids", encode(F.make_valid_utf8(text_or_empty(text_column)))
    )
    return encoded.withColumns(
        {name: F.col("token_ids")[name] for name in output_columns}
    )


def decode_texts(
    df: DataFrame, vocabulary: Vocabulary, token_ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` with each row's decoded text, including special tokens.

    A null id list decodes to an empty string.
    """
    configure_arrow_batch_size(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vars(vocabulary))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Vocabulary(**broadcast_vocab.value).decode, batches)

    return df.withColumn("decoded", decode(F.col(token_ids_column).cast("array<int>")))


def _pre_tokenize(piece: str) -> list[str]:
    if piece.removeprefix(" ").isalpha():
        return [piece]
    # Regex engines disagree on whether new Unicode characters are letters, so defer to the tokenizers library for those.
    if (
        piece.isascii()
        or piece.isprintable()
        or "Cn" not in map(unicodedata.category, piece)
    ):
        return _WORD_PATTERN.findall(piece)
    return [
        piece[start:end]
        for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(piece)
    ]


def _build_byte_decoder() -> dict[str, int]:
    """Map tokenizer-file characters to bytes.

    Visible Latin-1 bytes represent themselves; the rest use consecutive code points starting at U+0100.
    """
    code_points = itertools.count(0x100)
    return {
        chr(
            byte if chr(byte).isprintable() and byte != 0x20 else next(code_points)
        ): byte
        for byte in range(256)
    }


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    options += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    options += (
        token[flag]
        for token in config["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(options)
    )
