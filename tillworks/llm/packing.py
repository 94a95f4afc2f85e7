"""Pack tokenised documents into fixed-length sequences using sum-of-squares bin packing.

See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).
"""

import zlib
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import to_list_array, lengths_to_offsets, segment_ids
from tillworks.llm.bpe import ID_TYPE, ByteBpe
from tillworks.llm.executors import apply_text_udf, to_struct_array, ship_package
from tillworks.llm.texts import TextBlock
from tillworks.operators.staging import stage

_PIECE_SCHEMA = "piece int, start bigint, length bigint, ids_crc32 bigint"
_PIECE_SORT_KEYS = [
    ("length", "descending"),
    *((name, "ascending") for name in ("doc_id", "piece", "ids_crc32")),
]


@dataclass(frozen=True)
class _DocumentSplitter:
    tokenizer: ByteBpe
    capacity: int
    separator: int
    with_ids: bool

    def pieces(self, texts: TextBlock) -> pa.ListArray:
        encoded = self.tokenizer.encode(texts)
        doc_bounds = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(
            encoded.values.to_numpy().astype(ID_TYPE, copy=False),
            doc_bounds[1:],
            self.separator,
        )
        doc_lengths = np.diff(doc_bounds) + 1
        offsets = lengths_to_offsets(-(-doc_lengths // self.capacity))
        doc_idx = segment_ids(offsets)
        piece_idx = np.arange(offsets[-1])
        ends = (
            doc_lengths[doc_idx]
            - (offsets[doc_idx + 1] - 1 - piece_idx) * self.capacity
        )
        lengths = np.minimum(ends, self.capacity)
        piece_bounds = lengths_to_offsets(lengths)
        pieces = to_struct_array(
            piece=(piece_idx - offsets[doc_idx]).astype(np.int32),
            start=ends - lengths,
            length=lengths,
            ids_crc32=np.fromiter(
                map(zlib.crc32, np.split(ids, piece_bounds[1:-1])), np.int64
            ),
            **({"ids": to_list_array(ids, piece_bounds)} if self.with_ids else {}),
        )
        return to_list_array(pieces, offsets)


def split_into_pieces(
    docs: DataFrame,
    tokenizer: ByteBpe,
    capacity: int = 2048,
    separator: int = 0,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per piece with `doc_id`, `piece`, `start`, `length`, `ids_crc32` and optionally `ids`.

    Each document is tokenised and terminated with `separator`, so a null or empty text yields one token. Only
    documents longer than `capacity` are split: the remainder comes first, followed by full-length pieces.
    Duplicate rows and rows with a null id are processed normally. Other columns are dropped.
    """
    splitter = _DocumentSplitter(tokenizer, capacity, separator, with_ids)
    fields = f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    pieces = apply_text_udf(
        docs.sparkSession, splitter.pieces, f"array<struct<{fields}>>", text_col
    )
    return docs.select(F.col(id_col).alias("doc_id"), pieces.alias("pieces")).select(
        "doc_id", F.inline("pieces")
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, pieces_per_shard: int = 16_384
) -> DataFrame:
    """Assign each row from `split_into_pieces` a `sequence_id` and an `offset`, packing contiguously from 0.

    Pieces are distributed evenly across shards, which are packed in parallel. Each shard wastes about one sequence
    out of thousands, regardless of corpus size. Pieces of equal length are placed in id order. Empty input yields
    no rows. The row ids used for sharding are staged so that a retried task sees the same shard.
    """
    ship_package(pieces.sparkSession)
    staged = stage(
        pieces.drop("sequence_id", "offset").withColumn(
            "sequence_id", F.monotonically_increasing_id()
        )
    )
    n_shards = staged.count() // pieces_per_shard + 1
    sharded = staged.withColumn(
        "sequence_id", F.pmod(F.xxhash64("sequence_id"), F.lit(n_shards)).cast("int")
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        sorted_pieces = shard.drop_columns("sequence_id").sort_by(_PIECE_SORT_KEYS)
        sequence_ids, offsets = assign_to_sequences(
            sorted_pieces["length"].to_numpy(), capacity
        )
        sequence_ids += shard["sequence_id"][0].as_py() << 32
        return sorted_pieces.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )

    schema = staged.withColumn("offset", F.col("sequence_id")).schema
    n_partitions = min(
        n_shards, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        sharded.repartitionById(n_partitions, "sequence_id")
        .groupBy("sequence_id")
        .applyInArrow(pack_shard, schema)
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with `ids`, `doc_ids` and `offsets`. Requires `ids`."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.flatten(pieces["ids"]).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def assign_to_sequences(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset of each piece, in input order.

    Open sequences are counted by remaining capacity (gap). Each piece is placed to minimise the sum of the squared
    counts, with ties going to the smallest gap. A new sequence is opened only if no open one has room: since the
    longest pieces come first, opening one just to balance the counts would leave gaps with no pieces to fill them.
    """
    if len(lengths) and lengths.max() > capacity:
        raise ValueError(
            f"A piece of {lengths.max()} tokens does not fit a sequence of {capacity}."
        )
    counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap = defaultdict(list)
    n_sequences = 0
    sequence_ids = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    for piece_idx, length in enumerate(lengths.tolist()):
        valid_gaps = np.flatnonzero(counts[length:]) + length
        if len(valid_gaps):
            cost_delta = (
                1
                - 2 * counts[valid_gaps]
                + (2 * counts[valid_gaps - length] + 1) * (valid_gaps > length)
            )
            gap = int(valid_gaps[cost_delta.argmin()])
            counts[gap] -= 1
            sequence_id = sequences_by_gap[gap].pop()
        else:
            gap = capacity
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        sequence_ids[piece_idx], offsets[piece_idx] = sequence_id, capacity - gap
        if gap > length:
            counts[gap - length] += 1
            sequences_by_gap[gap - length].append(sequence_id)
    return sequence_ids, offsets
