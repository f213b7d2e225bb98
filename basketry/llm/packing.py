"""Best-fit packing of documents into training sequences, with no source or duplicate cluster repeated in a sequence.

Only documents longer than a sequence are split (Ding et al., 2024). Documents are hash-partitioned into batches of
bounded size, so that every batch reflects the corpus's source distribution, and each batch is packed independently.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    first,
    flatten,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from basketry.llm.exact_dedup import text_digest
from basketry.llm.rows import (
    assign_row_numbers,
    row_key,
    shuffle_partitions,
    split_skewed_groups,
)
from basketry.llm.tokens import Tokenizer
from basketry.operators.joins import broadcast_if_small
from basketry.operators.ordering import plan_ordering
from basketry.sources.scratch import materialize, materialize_with_metrics

SEQUENCE_TOKENS = 2048
DOCUMENTS_PER_BATCH = 4096
PIECES_PER_TASK = 65_536

PLACEMENT_COLUMNS = ("token_start", "n_tokens", "bin_id", "bin_offset")


class OpenBins:
    """Open bins sorted by ascending remaining capacity, each with bitmasks of its sources and clusters."""

    def __init__(self, capacity: int):
        self.capacity, self.n_bins = capacity, 0
        self.open: list[tuple[int, int, int, int]] = []

    def place(self, size: int, source_bit: int, cluster_bit: int) -> tuple[int, int]:
        """Place a piece in the best-fitting bin without a conflict, or in a new bin. Return the bin id and offset."""
        for position in range(bisect_left(self.open, (size,)), len(self.open)):
            remaining, bin_id, source_mask, cluster_mask = self.open[position]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del self.open[position]
                break
        else:
            remaining = self.capacity
            bin_id = self.n_bins
            source_mask = 0
            cluster_mask = 0
            self.n_bins += 1
        if remaining > size:
            insort(
                self.open,
                (
                    remaining - size,
                    bin_id,
                    source_mask | source_bit,
                    cluster_mask | cluster_bit,
                ),
            )
        return bin_id, self.capacity - remaining


def _bits(values: Iterable[Hashable]) -> list[int]:
    """Encode each distinct value as a unique single-bit mask, and null as 0."""
    positions: dict[Hashable, int] = {}
    return [
        0 if value is None else 1 << positions.setdefault(value, len(positions))
        for value in values
    ]


def _find_dominant_rows(
    bits: list[int], remainders: list[int], capacity: int
) -> set[int]:
    """Return the rows whose bit must appear in over half of the bins needed for the documents' final partial pieces."""
    bit_counts = Counter(
        bit
        for bit, remainder in zip(bits, remainders, strict=True)
        if bit and remainder
    )
    n_bins = math.ceil(sum(remainders) / capacity)
    return {row for row, bit in enumerate(bits) if bit_counts[bit] > max(1, n_bins / 2)}


def _pack_batch(batch: pa.Table, capacity: int) -> pa.Table:
    """Pack a batch's pieces in descending order of size, breaking ties by document id.

    Pieces of a dominant source or cluster go first. If placed last, each would need a new bin as the rest are full.
    """
    batch = batch.sort_by(
        [(name, "ascending") for name in ("doc_id", "text_hash", "source", "cluster")]
    )
    source_bits = _bits(batch["source"].to_pylist())
    cluster_bits = _bits(batch["cluster"].to_pylist())
    lengths = batch["length"].to_pylist()
    remainders = [length % capacity for length in lengths]
    dominant_rows = _find_dominant_rows(
        source_bits, remainders, capacity
    ) | _find_dominant_rows(cluster_bits, remainders, capacity)
    pieces = [
        (row, start, min(capacity, length - start))
        for row, length in enumerate(lengths)
        for start in range(0, length, capacity)
    ]
    pieces.sort(key=lambda piece: (piece[0] not in dominant_rows, -piece[2]))
    bins = OpenBins(capacity)
    placements = [
        (row, start, size, *bins.place(size, source_bits[row], cluster_bits[row]))
        for row, start, size in pieces
    ]
    row_indices, *placement_values = zip(*placements, strict=True)
    packed = batch.drop_columns(["length", "row_no"]).take(list(row_indices))
    for name, values in zip(PLACEMENT_COLUMNS, placement_values, strict=True):
        packed = packed.append_column(name, pa.array(values, pa.int64()))
    return packed


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = SEQUENCE_TOKENS,
    cluster: Column | None = None,
    lot_documents: int = DOCUMENTS_PER_BATCH,
) -> DataFrame:
    """Plan sequences of at most `capacity` tokens for (doc_id, text, source) rows, placing every token exactly once.

    Each output row is one piece: doc_id, its `token_start` in the document, `n_tokens`, `bin_id` (contiguous from 0),
    `bin_offset`, source, and hashes of the `cluster` and the text. No bin holds two pieces from the same source
    or cluster. Unless `cluster` is given, texts that differ only in whitespace form a cluster.

    A null source or cluster never conflicts. A null or empty text yields only the end-of-text token. Rows with
    null or duplicate ids are all packed. Other columns are ignored, and empty input gives an empty plan.
    """
    if capacity < 1 or lot_documents < 1:
        raise ValueError("capacity and lot size must be positive")
    cluster = text_digest(col("text")) if cluster is None else cluster
    doc_lengths = docs.select(
        row_key().alias("key"),
        col("source").cast("string"),
        cluster.alias("cluster"),
        tokenizer.count(col("text")).alias("length"),
    ).withColumn("cluster", when(col("cluster").isNotNull(), xxhash64("cluster")))
    items, n_items = assign_row_numbers(
        doc_lengths.select("key.*", "source", "cluster", "length")
    )

    batch_keys = ["lot", "part"]
    batch_id = pmod(
        xxhash64("doc_id", "text_hash"), lit(max(1, math.ceil(n_items / lot_documents)))
    )
    batched = split_skewed_groups(
        items.withColumn("lot", batch_id), ["lot"], 2 * lot_documents
    )
    schema = (
        batched.drop("length", "row_no")
        .withColumns(dict.fromkeys(PLACEMENT_COLUMNS, lit(None).cast("bigint")))
        .schema
    )
    packed = materialize(
        batched.repartition(shuffle_partitions(docs.sparkSession), *batch_keys)
        .groupBy(*batch_keys)
        .applyInArrow(lambda batch: _pack_batch(batch, capacity), schema.toNullable())
    )

    bin_counts, metrics = materialize_with_metrics(
        packed.groupBy(*batch_keys).agg((F.max("bin_id") + 1).alias("n_bins")),
        n=count("*"),
    )
    running_totals = plan_ordering(bin_counts, None, batch_keys).scan(
        bin_counts, running={"bins_so_far": col("n_bins")}
    )
    return (
        packed.join(broadcast_if_small(running_totals, metrics["n"]), batch_keys)
        .withColumn("bin_id", col("bin_id") + col("bins_so_far") - col("n_bins"))
        .select("doc_id", *PLACEMENT_COLUMNS, "source", "cluster", "text_hash")
    )


def _texts_by_part(docs: DataFrame, placements: DataFrame) -> DataFrame:
    """Return the `text` and placements (`places`) per key and part. Only texts of skewed keys are shuffled twice."""
    texts = docs.select(row_key().alias("key"), "text")
    part_texts = texts.withColumn("part", lit(0).cast("bigint"))
    extra_parts, metrics = materialize_with_metrics(
        placements.filter("part > 0").select("key", "part").distinct(), n=count("*")
    )
    if metrics["n"]:
        skewed_texts = texts.join(
            broadcast_if_small(extra_parts, metrics["n"]), "key", "left_semi"
        ).dropDuplicates(["key"])
        part_texts = part_texts.unionByName(skewed_texts.join(extra_parts, "key"))
    placement = struct("doc_id", *PLACEMENT_COLUMNS).alias("place")
    combined = part_texts.withColumn("text", coalesce("text", lit(""))).unionByName(
        placements.select("key", "part", placement), allowMissingColumns=True
    )
    grouped = combined.groupBy("key", "part").agg(
        first("text", ignorenulls=True).alias("text"),
        collect_list("place").alias("places"),
    )
    return grouped.filter(col("text").isNotNull())


def build_packed_sequences(
    docs: DataFrame,
    plan: DataFrame,
    tokenizer: Tokenizer,
    pieces_per_task: int = PIECES_PER_TASK,
) -> DataFrame:
    """Execute a packing plan, returning each `bin_id` with unpadded `token_ids` and its pieces' `doc_ids` and `offsets`.

    A row key with more than `pieces_per_task` pieces, counting duplicates, is split across tasks with the same result.
    """
    keyed_plan = plan.withColumns(
        {"key": struct("doc_id", "text_hash"), "row_no": col("bin_id")}
    )
    placements = split_skewed_groups(keyed_plan, ["key"], pieces_per_task)
    encoded = _texts_by_part(docs, placements).select(
        "places", tokenizer.encode(col("text")).alias("ids")
    )
    token_ids = F.slice(
        "ids", (col("token_start") + 1).cast("int"), col("n_tokens").cast("int")
    )
    pieces = col("pieces")
    return (
        encoded.select("ids", inline("places"))
        .groupBy("bin_id")
        .agg(
            sort_array(
                collect_list(struct("bin_offset", "doc_id", token_ids.alias("ids")))
            ).alias("pieces")
        )
        .select(
            "bin_id",
            flatten(pieces["ids"]).alias("token_ids"),
            pieces["doc_id"].alias("doc_ids"),
            pieces["bin_offset"].alias("offsets"),
        )
    )


def build_packed_pieces(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Plan and build the packed sequences, then return one row per piece with the same columns as the plan."""
    plan = pack_documents(docs, tokenizer)
    end_offsets = array_append(
        F.slice("offsets", 2, F.size("offsets")), F.size("token_ids").cast("bigint")
    )
    spans = arrays_zip(
        col("doc_ids").alias("doc_id"),
        col("offsets").alias("bin_offset"),
        end_offsets.alias("end"),
    )
    return (
        build_packed_sequences(docs, plan, tokenizer)
        .select("bin_id", inline(spans))
        .withColumn("n_tokens", col("end") - col("bin_offset"))
        .join(plan.drop("doc_id", "n_tokens"), ["bin_id", "bin_offset"])
        .select(*plan.columns)
    )
