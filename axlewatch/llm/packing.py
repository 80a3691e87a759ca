"""Best-fit packing of tokenized documents into training sequences, planned on a histogram of lengths.

Best-fit decreasing treats pieces of equal length as interchangeable, so it can run on counts. The plan's size
depends only on the sequence length, not the corpus size. Each piece is then assigned a slot by its rank among
pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from axlewatch.llm.corpus import read_table
from axlewatch.llm.draws import draw, draw_bucket_index
from axlewatch.llm.shipping import broadcast
from axlewatch.llm.tokens import TextEncoder, WordEncoder, tokenizer_file
from axlewatch.llm.words import (
    iter_chunks,
    lengths_to_offsets,
    concat_ranges,
    sanitize_text,
)
from axlewatch.operators.sequences import Series, with_running_totals
from axlewatch.operators.totals import count_of
from axlewatch.storage.scratch import materialize

SEQUENCE_LENGTH = 4096
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

_TOKEN_ID_DTYPE = np.dtype("<u4")


class Slots(NamedTuple):
    """Slot assignments for ``pieces`` pieces of the same length, starting at rank ``first_rank``.

    The pieces fill consecutive sequences, ``per_sequence`` in each, contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """A run of consecutive sequences with the same layout and remaining capacity."""

    room: int
    first: int
    sequences: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Compute the best-fit decreasing placements for ``histogram[length]`` pieces of each length.

    Each length splits at most one run of sequences in three, and filling a run at least halves its remaining
    capacity, so there are fewer than ``3 * capacity * (log2(capacity) + 2)`` entries.
    """
    plan = []
    runs = [_SequenceRun(capacity, 0, sum(histogram.values()))]
    for length in sorted(histogram, reverse=True):
        n_placed = 0
        while n_remaining := histogram[length] - n_placed:
            run = runs.pop(bisect_left(runs, (length,)))
            # The best-fit sequence stays the best fit while pieces still fit, so fill it before moving to the next.
            per_sequence = min(run.room // length, n_remaining)
            n_filled = min(run.sequences, n_remaining // per_sequence)
            plan.append(
                Slots(
                    length,
                    n_placed,
                    n_filled * per_sequence,
                    run.first,
                    per_sequence,
                    capacity - run.room,
                )
            )
            n_placed += n_filled * per_sequence
            insort(
                runs,
                _SequenceRun(run.room - per_sequence * length, run.first, n_filled),
            )
            if n_filled < run.sequences:
                insort(
                    runs,
                    _SequenceRun(
                        run.room, run.first + n_filled, run.sequences - n_filled
                    ),
                )
    return plan


def split_into_pieces(
    docs: DataFrame,
    vocab_path: Path,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
    encoder: type[TextEncoder] = TextEncoder,
) -> DataFrame:
    """Encode each row's ``text``, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns doc_id, piece (0-based), start (token offset in the document), length, ids (little-endian unsigned
    32-bit integers) and ids_crc32. A null or empty text yields only ``eos_id``. Duplicate rows produce duplicate
    pieces, a null id stays null, and other columns are ignored. Only the driver needs access to ``vocab_path``.
    """
    # A worker deserializes a broadcast once, so the encoder's word cache is reused across all of its tasks.
    broadcast_encoder = broadcast(
        docs.sparkSession, encoder(Path(vocab_path).read_text(encoding="utf-8"))
    )

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                ids, offsets = broadcast_encoder.value.encode(batch["text"][chunk])
                ids_with_eos = np.insert(ids, offsets[1:], eos_id)
                yield _pieces(
                    batch["doc_id"][chunk], ids_with_eos, np.diff(offsets) + 1, capacity
                )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text("text").alias("text"),
    )
    pieces = texts.mapInArrow(
        encode_and_split, "doc_id long, piece int, start long, length long, ids binary"
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def _pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_index = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_lengths[doc_index] - piece_index * capacity, capacity)
    buffers = [
        (lengths_to_offsets(lengths) * _TOKEN_ID_DTYPE.itemsize).astype(np.int32),
        token_ids.astype(_TOKEN_ID_DTYPE, copy=False),
    ]
    token_bytes = pa.Array.from_buffers(
        pa.binary(), len(piece_index), [None, *map(pa.py_buffer, buffers)]
    )
    columns = [
        doc_ids.take(doc_index),
        piece_index.astype(np.int32),
        piece_index * capacity,
        lengths,
        token_bytes,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the result of ``split_into_pieces``.

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are ranked in hash order, in
    buckets, so a heavily skewed length is spread across all tasks and results are deterministic.
    """
    materialized = materialize(pieces)
    histogram = dict(materialized.groupBy("length").count().collect())
    if max(histogram, default=0) > capacity:
        raise ValueError(
            f"a piece of {max(histogram)} tokens does not fit into sequences of {capacity}"
        )
    plan = np.array(plan_best_fit(histogram, capacity), np.int64).reshape(
        -1, len(Slots._fields)
    )
    slots = pieces.sparkSession.createDataFrame(
        pa.table(list(plan.T), list(Slots._fields))
    )

    sort_key = draw("doc_id", "piece", "ids_crc32")
    series = Series(
        ["length"], sort_key, draw_bucket_index(sort_key, sum(histogram.values()))
    )
    ranked = with_running_totals(materialized, series, {"ordinal": count_of("length")})
    slot_index = F.col("ordinal") - 1 - F.col("first_rank")
    index_in_sequence = slot_index % F.col("per_sequence")
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter((slot_index >= 0) & (slot_index < F.col("pieces")))
        .select(
            *materialized.columns,
            (
                F.col("first_sequence")
                + F.call_function("div", slot_index, F.col("per_sequence"))
            ).alias("sequence_id"),
            (F.col("first_offset") + index_in_sequence * F.col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Aggregate ``place_pieces`` output to one row per sequence: ``ids``, and its pieces' ``doc_ids`` and ``offsets``.

    The offsets are where a trainer resets its attention mask.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack ``docs`` into 4096-token sequences with the word vocabulary; return each piece's position and checksum."""
    vocab_path = tokenizer_file(WORD_VOCABULARY, tokenizer_dir)
    return place_pieces(
        split_into_pieces(docs, vocab_path, END_OF_DOCUMENT, encoder=WordEncoder)
    ).drop("ids")


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token training sequences by best fit, splitting only those that are longer."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))
