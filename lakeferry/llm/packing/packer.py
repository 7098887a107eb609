"""Sequence packing based on lexical retrieval.

Documents are partitioned into bounded-size shards by their top-weighted term, which co-locates
related documents at any corpus size. Each shard gets a BM25 index. A sequence starts with a seed
document and is filled with its highest-scoring unpacked neighbours. A neighbour that overflows is
split, and its remainder seeds the next sequence, so only a shard's last sequence needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    flatten,
    floor,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from lakeferry.functions.columns import column
from lakeferry.llm import arrays, frames
from lakeferry.llm.frames import Columns
from lakeferry.llm.packing.bm25 import Bm25Index, measure_corpus
from lakeferry.llm.packing.tokens import default_tokenizer_path, encoder_for

# Number of hash buckets for groups and key terms. A cell is a (group bucket, term bucket) pair, so
# the cell table, which is collected and broadcast, is capped at about a million narrow rows.
_GROUP_SLOTS, _TERM_SLOTS = 256, 4_096

# Bit offset of the bucket index within a key term's hash.
_SLOT_SHIFT = 43

# Fixed overhead added to each document's size, which caps the number of documents per shard.
_DOCUMENT_BYTES = 256

# Prune packed documents from the index once they exceed this fraction of its candidates, unless
# only a few candidates remain.
_PACKED_SHARE, _FEW_CANDIDATES = 1 / 8, 64

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, relevance double, ids array<int>"
)


@dataclass(frozen=True)
class RetrievalPacker:
    """Packs the tokens of all documents into sequences of related documents.

    Attributes:
        tokenizer_path: Path to a local `tokenizers` file. Defaults to `default_tokenizer_path()`.
        end_id: EOS token id appended to every document.
        group_by: Columns, such as language, used to co-locate rows with equal values in shards.
        shard_bytes: Target text size per shard. Each index covers one shard, and a task holds one
            shard in memory at a time.
    """

    tokenizer_path: str | None = None
    sequence_tokens: int = 2048
    end_id: int = 1
    group_by: Sequence[str] = ()
    shard_bytes: int = 6 << 20
    id_column: str = "doc_id"
    text_column: str = "text"

    def pieces(self, docs: DataFrame) -> DataFrame:
        """Return one row per document piece in a sequence. Every token is in exactly one piece.

        Each row has `doc_id`, `doc_tokens`, `start` (within the document), `length`, the token
        `ids` and their checksum `ids_crc32`, `sequence_id`, `offset` (within the sequence) and
        `relevance` (the BM25 score against the sequence's seed, or null for the seed itself).

        Null or empty text produces only the EOS token. Every row is packed, including rows with
        null or duplicate ids. Relevance ties are broken by smallest id, and the result is
        independent of row order and partitioning. Long documents span multiple sequences. Other
        columns are ignored, and empty input produces empty output.
        """
        definition = Path(self.tokenizer_path or default_tokenizer_path()).read_text(
            "utf-8"
        )
        group = pmod(xxhash64(lit(0), *map(column, self.group_by)), lit(_GROUP_SLOTS))
        texts = docs.select(
            column(self.id_column).cast("long").alias("doc_id"),
            frames.text_or_empty(self.text_column).alias("text"),
            group.alias("group"),
        )
        tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(definition)
        total_bytes = texts.agg(F.sum(_row_weight())).first()[0] or 1
        corpus, doc_stats = measure_corpus(texts, -(-total_bytes // self.shard_bytes))

        def pack_shard(batch: pa.RecordBatch) -> Iterator[Columns]:
            batch = batch.sort_by([("doc_id", "ascending"), ("text", "ascending")])
            ids, offsets = encoder_for(tokenizer_broadcast.value).encode(batch["text"])
            ids, sizes = np.insert(ids, offsets[1:], self.end_id), np.diff(offsets) + 1
            index = Bm25Index(batch["text"], batch["holders"], corpus)
            *layout, relevance = zip(
                *_pack_sequences(index, sizes.tolist(), self.sequence_tokens)
            )
            doc_idx, starts, lengths, seq_ids, seq_offsets = map(np.array, layout)
            flat_starts = arrays.lengths_to_offsets(sizes)[doc_idx] + starts
            pieces = [
                ids[pos : pos + n]
                for pos, n in zip(flat_starts.tolist(), lengths.tolist())
            ]
            yield [
                *(
                    batch["doc_id"].take(doc_idx),
                    starts,
                    lengths,
                    list(map(zlib.crc32, pieces)),
                ),
                *(
                    sizes[doc_idx],
                    (batch["shard"][0].as_py() << 32) + seq_ids,
                    seq_offsets,
                    relevance,
                ),
                arrays.to_list_array(pieces),
            ]

        bucketed = frames.store(_assign_cells(doc_stats), "routed-texts")
        return frames.map_groups(
            self._sharded(bucketed), "shard", pack_shard, _PIECE_SCHEMA
        )

    def sequences(self, docs: DataFrame) -> DataFrame:
        """Return each `sequence_id` with unpadded `ids` and its pieces' `doc_ids` and `offsets`."""
        pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
            "pieces"
        )
        grouped = self.pieces(docs).groupBy("sequence_id").agg(pieces)
        return grouped.select(
            "sequence_id",
            flatten("pieces.ids").alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )

    def _sharded(self, df: DataFrame) -> DataFrame:
        """Range-partition by cell into evenly sized shards, hashing rows within each cell."""
        cells = (
            df.groupBy("cell")
            .agg(F.sum("weight").alias("size"))
            .toArrow()
            .sort_by("cell")
        )
        bounds = arrays.lengths_to_offsets(cells["size"].to_numpy())
        cell_ranges = df.sparkSession.createDataFrame(
            cells.append_column("first", [bounds[:-1]])
        )
        total_bytes = max(1, int(bounds[-1]))
        n_shards = -(-total_bytes // self.shard_bytes)
        position = col("first") + pmod(xxhash64("doc_id", "text"), col("size"))
        shard = floor(position / total_bytes * n_shards).cast("int").alias("shard")
        sharded_df = df.join(broadcast(cell_ranges), "cell")
        sharded_df = sharded_df.select("doc_id", "text", "holders", shard)
        return frames.repartition_round_robin(sharded_df, "shard", n_shards)


def _assign_cells(doc_stats: DataFrame) -> DataFrame:
    """Assign each document a `weight` and a `cell` derived from its group and key term."""
    term_bucket = shiftrightunsigned("key_term", _SLOT_SHIFT) % _TERM_SLOTS
    cell = (col("group") * _TERM_SLOTS + term_bucket).alias("cell")
    return doc_stats.select(
        "doc_id", "text", "holders", cell, _row_weight().alias("weight")
    )


def _row_weight() -> Column:
    return octet_length("text").cast("long") + _DOCUMENT_BYTES


def _pack_sequences(
    index: Bm25Index, sizes: list[int], capacity: int
) -> Iterator[tuple]:
    """Yield (document index, start, length, sequence id, offset, relevance) for each piece."""
    candidates = np.arange(len(sizes))
    score_mask = np.zeros(len(sizes))
    scores = np.zeros(len(sizes))
    seq_id = 0
    offset = 0
    for n_remaining in reversed(range(len(sizes))):
        best_idx = scores.argmax()
        doc = int(candidates[best_idx])
        start = 0
        relevance = float(scores[best_idx])
        score_mask[best_idx] = scores[best_idx] = -np.inf
        while start < sizes[doc]:
            length = min(sizes[doc] - start, capacity - offset)
            is_seed = offset == 0
            yield doc, start, length, seq_id, offset, None if is_seed else relevance
            start = start + length
            offset = (offset + length) % capacity
            seq_id += offset == 0
        if is_seed:
            if _FEW_CANDIDATES < n_remaining < (1 - _PACKED_SHARE) * len(candidates):
                is_unpacked = score_mask == 0
                index.keep_candidates(is_unpacked)
                candidates = candidates[is_unpacked]
                score_mask = score_mask[is_unpacked]
            scores = index.scores(doc) + score_mask
