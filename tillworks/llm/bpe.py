"""Byte-level BPE encoding and decoding that matches the output of the `tokenizers` library."""

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import to_list_array, lengths_to_offsets
from tillworks.llm.executors import (
    iter_block_slices,
    apply_text_udf,
    to_struct_array,
    ship_package,
    expand_struct,
)
from tillworks.llm.merges import MergeTable
from tillworks.llm.pretokens import WordSplitter
from tillworks.llm.texts import TextBlock, WordCache

ID_TYPE = np.dtype("<i4")

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class ByteBpe:
    """A byte-level BPE tokenizer loaded from `tokenizer.json`. It does not truncate, pad or add special tokens.

    Special token strings inside a document are encoded as those tokens. The file is read on the driver, and
    the tokenizer is broadcast to the executors. The broadcast size depends only on the vocabulary.
    """

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        byte_decoder = _alphabet()
        token_bytes = {
            token: token.translate(byte_decoder).encode("latin-1")
            for token in spec["model"]["vocab"]
        }
        vocab = {
            token_bytes[token]: token_id
            for token, token_id in spec["model"]["vocab"].items()
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        special_tokens = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }

        self.merges = MergeTable(
            vocab, [(token_bytes[left], token_bytes[right]) for left, right in merges]
        )
        self._specials = {
            token: np.array(token_id, ID_TYPE).tobytes()
            for token, token_id in special_tokens.items()
        }
        self._splitter = WordSplitter(special_tokens)
        self._memo = WordCache()
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        self._tokens = TextBlock.of(
            [id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 2)]
        )

    def encode(self, texts: TextBlock) -> pa.ListArray:
        words = self._splitter.split(texts)
        word_encodings = pa.array(
            self._memo.results(words.distinct, self._packed_ids), pa.large_binary()
        )
        packed = TextBlock.of(word_encodings.take(words.codes))
        return to_list_array(
            packed.data.view(ID_TYPE), packed.offsets[words.offsets] // ID_TYPE.itemsize
        )

    def decode(self, sequences: pa.ListArray) -> pa.StringArray:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        tokens = TextBlock.of(
            self._tokens.arrow().take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        joined = TextBlock(tokens.data, tokens.offsets[_get_list_offsets(sequences)])
        return pa.array(
            [text.decode(errors="replace") for text in joined.as_bytes()], pa.string()
        )

    def round_trip(self, texts: TextBlock) -> pa.StructArray:
        ids = self.encode(texts)
        return to_struct_array(ids=ids, decoded=self.decode(ids))

    def _packed_ids(self, words: list[bytes]) -> Iterator[bytes]:
        ids, offsets = self.merges.encode(TextBlock.of(words))
        packed = TextBlock(
            ids.astype(ID_TYPE).view(np.uint8), offsets * ID_TYPE.itemsize
        )
        return map(self._specials.get, words, packed.as_bytes())


def encode(df: DataFrame, tokenizer: ByteBpe, text_col: str = "text") -> DataFrame:
    """Add an `ids` column with all token ids of each text. Null or empty text yields an empty array."""
    return df.withColumn(
        "ids", apply_text_udf(df.sparkSession, tokenizer.encode, "array<int>", text_col)
    )


def decode(df: DataFrame, tokenizer: ByteBpe, ids_col: str = "ids") -> DataFrame:
    """Add a `decoded` column with the text of each token id array, including special tokens.

    A null array yields an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    ship_package(df.sparkSession)
    broadcast_tokenizer = df.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_block_slices(_get_list_offsets(batch) * ID_TYPE.itemsize):
                yield broadcast_tokenizer.value.decode(batch[block])

    return df.withColumn("decoded", decode_batches(ids_col))


def round_trip(df: DataFrame, tokenizer: ByteBpe, text_col: str = "text") -> DataFrame:
    """Run `encode` and then `decode` in a single pass to audit a tokenizer on a corpus.

    All rows are kept, including duplicates and rows with nulls. Existing `ids` or `decoded` columns are overwritten.
    """
    return expand_struct(
        df,
        apply_text_udf(
            df.sparkSession,
            tokenizer.round_trip,
            "ids array<int>, decoded string",
            text_col,
        ),
    )


def _get_list_offsets(list_array: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(pc.list_value_length(list_array).fill_null(0).to_numpy())


def _alphabet() -> dict[int, int]:
    """Map placeholder code points (256 and up) to bytes. Tokenizer files store visible Latin-1 bytes unchanged."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, 256))


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_flags = [
        model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in _UNSUPPORTED_OPTIONS),
        *(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in spec["added_tokens"]
        ),
    ]
    if any(unsupported_flags):
        raise ValueError(
            "Only byte-level BPE without a normaliser, word markers or a prefix space is supported."
        )
