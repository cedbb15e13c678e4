"""Pack tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm.storage import checkpointed

#: The split pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS_FILE, TOKENIZER_FILE = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
END_OF_TEXT = {"<|endoftext|>": 50256}
#: Bins with at most this many free places are given out as they are.
NEARLY_FULL = 4
FAN_IN = 8
#: Pieces that one task packs at most after the first round.
PIECES_PER_TASK = 2_000_000

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, ids array<int>"
_PLACES = "sequence_id bigint, offset bigint, filled bigint"


@lru_cache(maxsize=2)
def encoding(folder: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary in ``folder``, where the end-of-text mark is a token of its own."""
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=END_OF_TEXT)


@lru_cache(maxsize=2)
def _tokenizer(folder: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(folder, TOKENIZER_FILE))


def token_ids(text: str, folder: str) -> np.ndarray:
    """Ids of a text, the same from both libraries; the faster one has no room for a million blanks in a row."""
    try:
        return encoding(folder).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_tokenizer(folder).encode(text, add_special_tokens=False).ids, np.uint32)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Put each item, largest first, into the fullest bin that still has room for it.

    Returns each item's bin and its offset there, and the number of bins. Bins are
    found through a bit mask of the free room that exists, not by search.
    """
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own, count = capacity, count, count + 1
        bins[i], offsets[i] = own, capacity - room
        if left := room - size:
            by_room[left].append(own)
            rooms |= 1 << left
    return bins, offsets, count


def _pieces(batch: pa.RecordBatch, folder: str, capacity: int, end_id: int, with_ids: bool) -> dict[str, list]:
    out: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
        ids = np.append(token_ids(text.as_py() or "", folder), end_id).astype("<u4")
        cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
        for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            own = ids[a:b]
            for k, v in zip(out, (doc_id, piece, a, b - a, zlib.crc32(own), own.astype(np.int32) if with_ids else None), strict=True):
                out[k].append(v)
    return out


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    A document is its token ids and then ``end_id``; a null text is empty. Only
    longer documents are cut, into pieces of ``capacity`` after a first one that may
    be shorter. Each input partition packs its own pieces by best fit and gives out
    the nearly full sequences. The others travel as items up a tree whose nodes
    pack those of ``FAN_IN`` nodes below, until one node is left or its tasks would
    hold too many pieces. Only numbers travel, never text.

    Returns per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset
    and, ``with_ids``, the ids. An empty table gives no rows, repeated rows are
    packed like any others.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]

    def pack(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        bins, offsets, count = best_fit(sizes, capacity)
        filled = np.bincount(bins, weights=sizes, minlength=count).astype(np.int64)
        task = TaskContext.get()
        return bins + (task.partitionId() << 36), offsets, filled[bins]

    def first_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [_pieces(b, folder, capacity, end_id, with_ids) for b in batches]
        columns = {k: [v for part in held for v in part[k]] for k in (held[0] if held else ())}
        if columns and columns["length"]:
            placed = pack(np.array(columns["length"], np.int64))
            yield _batch(columns | dict(zip(("sequence_id", "offset", "filled"), placed, strict=True)))

    def next_round(level: int):
        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held = [b for b in batches if b.num_rows]
            if held:
                rows = pa.Table.from_batches(held)
                _, first, own = np.unique(rows["sequence_id"].to_numpy(), return_index=True, return_inverse=True)
                sequence, offset, filled = pack(rows["filled"].to_numpy()[first])
                new = {"sequence_id": sequence[own] + (level << 58), "offset": offset[own] + rows["offset"].to_numpy(), "filled": filled[own]}
                for name, values in new.items():
                    rows = rows.set_column(rows.schema.get_field_index(name), name, pa.array(values, pa.int64()))
                yield from rows.combine_chunks().to_batches()

        return merge

    schema = f"{_PIECES}, {_PLACES}"
    source = docs.select(F.col(id_column).cast("bigint"), text_column)
    placed = checkpointed(source.mapInArrow(first_round, schema))
    nodes, level, done = max(1, placed.rdd.getNumPartitions()), 0, []
    while True:
        is_open = F.col("filled") < capacity - NEARLY_FULL
        waiting = placed.where(is_open).count() if level < 15 else 0
        above = max(-(-nodes // FAN_IN), -(-waiting // PIECES_PER_TASK))
        if not waiting or (level and above >= nodes):
            done.append(placed)
            break
        done.append(placed.where(~is_open))
        nodes, level = min(above, nodes), level + 1
        # Sequences of one task share the upper bits of their id, so neighbours meet in a node.
        node = F.shiftright("sequence_id", 36).bitwiseAND(F.lit((1 << 22) - 1)) % nodes
        placed = checkpointed(placed.where(is_open).repartition(nodes, node).mapInArrow(next_round(level), schema))
    packed = done[0]
    for more in done[1:]:
        packed = packed.unionByName(more)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids]
    return packed.select(*names)


def _batch(columns: dict) -> pa.RecordBatch:
    kinds = {"piece": pa.int32(), "ids": pa.list_(pa.int32())}
    return pa.RecordBatch.from_pydict({k: pa.array(v, kinds.get(k, pa.int64())) for k, v in columns.items()})


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``input_ids``, from pieces that carry ids."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(pieces, lambda p: p["ids"])).alias("input_ids"))
