"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) using a network trained on the corpus.

Word counts cover all documents, and training predicts every word of every document. The counts and the weights
that scale with the vocabulary are stored as Spark tables. Documents are hash-partitioned into blocks of bounded
size, and each block is joined with the rows its words need. Each task trains a local replica of those weights on
its block, and Spark averages the replicas several times per epoch. Per-(block, word) and per-(block, node) records
are packed into binary messages and shuffled between the blocks and the shards of those tables.
"""

import gc
import math
from collections.abc import Callable, Iterator, Sequence
from contextvars import copy_context
from dataclasses import astuple, dataclass, replace
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    octet_length,
    pmod,
    shiftright,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketry.llm.matrices import weighted_run_sums, find_runs
from basketry.llm.model_files import load_arrays, save_arrays
from basketry.llm.parcels import (
    MESSAGE_SCHEMA,
    deserialize_records,
    serialize_records,
    make_records,
)
from basketry.llm.rows import (
    unused_column_name,
    limit_arrow_batch_size,
    materialize_result,
    with_struct_fields,
)
from basketry.llm.window_network import Adagrad, Architecture, WindowNetwork
from basketry.llm.word_tree import (
    NODES_PER_CHUNK,
    Subtree,
    LeafBatch,
    serialize_weights,
    spelling_codes,
    deserialize_weights,
    with_ancestors,
)
from basketry.llm.words import ALPHANUMERIC_TABLE, PerText, TokenizedTexts, chunk_texts
from basketry.operators.frames import create_local_dataframe
from basketry.operators.ordering import plan_ordering
from basketry.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

BLOCK_BYTES = 48 << 20
SMALL_BLOCK_BYTES = 1 << 20
WEIGHTS_PER_ROW = 1024
MAX_BUFFERED_WORD_COUNTS = 2_000_000
ROWS_PER_SHARD = 500_000
# Batch size does not affect scores, so it can be larger than in training.
SCORING_BATCH_SIZE = 1 << 14

NODE_SCHEMA = "node bigint, prior float, weights binary"
SCORE_SCHEMA = "n_tokens bigint, pseudo_log_likelihood double, pseudo_perplexity double"

WORD_COUNT_DTYPE = np.dtype(
    [("word", "<i8"), ("spelling", "<i4"), ("n", "<i8"), ("block", "<i4")]
)
WORD_DTYPE = np.dtype([("word", "<i8"), ("n", "<i8"), ("leaf", "<i8")])
NODE_REQUEST_DTYPE = np.dtype([("node", "<i8"), ("block", "<i4")])


def _node_replica_dtype(width: int) -> np.dtype:
    """Return the dtype of a node replica sent to or from a block. `n` is its averaging weight, or 0 if untrained."""
    return np.dtype(
        [("node", "<i8"), ("prior", "<f4"), ("n", "<f4"), ("weights", "<f2", (width,))]
    )


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each epoch covers `shares` disjoint splits and averages the tasks' weights after each."""

    epochs: int = 1
    shares: int = 3
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class BlockWordCounts:
    """Word counts for each of `n_blocks` blocks, as `WORD_COUNT_DTYPE` records routed by word to `n_blocks` shards."""

    parcels: DataFrame
    n_blocks: int
    text_bytes: int


@dataclass(frozen=True)
class SharedModel:
    """State sent to every task: the most frequent words' hashes, their network, and the count of all other words."""

    commonest: np.ndarray
    network: WindowNetwork
    weights: np.ndarray
    n_others: int
    seed: int

    @cached_property
    def _tokens(self) -> pd.Index:
        return pd.Index(self.commonest)

    def branches(self, words: pa.Table, nodes: pa.Table) -> Subtree:
        subtree = Subtree(
            words, nodes, self.network.shape.embedding_size, self.n_others
        )
        subtree.draw_untrained(self.seed)
        return subtree

    def read(
        self, texts: Sequence[bytes], subtree: Subtree, size: int = 0
    ) -> tuple[Iterator[tuple], PerText]:
        """Encode texts as (tokens, leaves) batches, and return them with each word's log-probability within its leaf."""
        words = TokenizedTexts(texts, ALPHANUMERIC_TABLE)
        codes = self._tokens.get_indexer(words.hashes.view(np.int64))
        tail_indices = np.flatnonzero(codes < 0)
        in_leaf_log_probs = np.zeros(len(codes))
        leaves, in_leaf_log_probs[tail_indices] = subtree.locate(words, tail_indices)
        codes[tail_indices] = leaves << 32 | len(self.commonest)
        batches = (
            (batch & 0xFFFFFFFF, batch >> 32)
            for batch in self.network.batches(words.per_text(codes), size)
        )
        return batches, words.per_text(in_leaf_log_probs)

    def log_probabilities(self, texts: Sequence[bytes], subtree: Subtree) -> PerText:
        batches, in_leaf_log_probs = self.read(texts, subtree, SCORING_BATCH_SIZE)
        scores = [
            self.network.log_probabilities(
                self.weights, tokens, leaves=LeafBatch(subtree, leaves)
            )
            for tokens, leaves in batches
        ]
        return PerText(
            np.concatenate([[], *scores]) + in_leaf_log_probs.values,
            in_leaf_log_probs.bounds,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A model with each corpus word's count `n` and optional `leaf` in `words`, and the tree's weights in `nodes`.

    Words below the architecture's `min_count` fall back to the leaf of their spelling code (a row where `is_word` is
    false) and split its probability in proportion to their counts. An out-of-vocabulary word gets a count of 0.5.
    """

    trunk: SharedModel
    words: DataFrame
    nodes: DataFrame

    @property
    def network(self) -> WindowNetwork:
        return self.trunk.network

    def log_probabilities(self, texts: Sequence[bytes]) -> PerText:
        """Return each word's natural log-probability given its context within its text. Triggers a Spark job."""
        block_df = create_local_dataframe(
            self.words.sparkSession,
            [(0, text) for text in texts],
            "block int, text binary",
        )
        with scratch_scope(block_df.sparkSession):
            tallies = BlockWordCounts(
                _count_words_per_block(block_df, 1), 1, sum(map(len, texts))
            )
            messages = self.with_nodes(self.words_for(tallies, 1), 1).toArrow()
        return self.trunk.log_probabilities(
            texts, _load_subtree(self.trunk, [messages])
        )

    def words_for(self, tallies: BlockWordCounts, n_blocks: int) -> DataFrame:
        """Return messages with the `WORD_DTYPE` records for each block's words and their fallback spelling codes.

        `n_blocks` must divide `tallies.n_blocks`. Blocks whose ids are equal modulo `n_blocks` are merged.
        """
        n_shards = _n_shards(self.words, tallies.n_blocks)

        def reshard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                requests = deserialize_records(batch["parcel"], WORD_COUNT_DTYPE)
                yield from serialize_records(requests, requests["word"] % n_shards)

        def lookup_words(
            words: pa.Table, requests: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            records = make_records(
                WORD_DTYPE,
                *(words[name].fill_null(0).to_numpy() for name in WORD_DTYPE.names),
            )
            indices = (
                pc.index_in(pa.array(requests["word"]), words["word"].combine_chunks())
                .fill_null(-1)
                .to_numpy()
            )
            pairs = (
                indices.astype(np.int64) * n_blocks + requests["block"] % n_blocks
            )[indices >= 0]
            rows, blocks = np.divmod(pd.unique(pairs), n_blocks)
            return serialize_records(records.take(rows), blocks)

        requests_df = (
            tallies.parcels
            if n_shards == tallies.n_blocks
            else tallies.parcels.mapInArrow(reshard, MESSAGE_SCHEMA)
        )
        return materialize(
            _map_shards(
                self.words.select(*WORD_DTYPE.names),
                requests_df,
                WORD_COUNT_DTYPE,
                n_shards,
                lookup_words,
                MESSAGE_SCHEMA,
            )
        )

    def with_nodes(self, word_messages: DataFrame, n_blocks: int) -> DataFrame:
        """Union the word messages of `n_blocks` consecutive blocks with messages holding their ancestor nodes."""
        n_shards = _n_shards(self.nodes, n_blocks)
        width = self.network.shape.embedding_size

        def request_nodes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                nodes = with_ancestors(
                    deserialize_records(
                        pa.Table.from_batches(batches)["parcel"], WORD_DTYPE
                    )["leaf"]
                )
                yield from serialize_records(
                    make_records(
                        NODE_REQUEST_DTYPE, nodes, batches[0]["address"][0].as_py()
                    ),
                    nodes % n_shards,
                )

        def lookup_nodes(
            nodes: pa.Table, requests: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            records = _make_node_replicas(
                nodes, nodes["weights"].is_valid().to_numpy(), width
            )
            indices = pd.Index(records["node"]).get_indexer(requests["node"])
            replicas = np.append(records, np.zeros(1, records.dtype)).take(indices)
            replicas["node"] = requests["node"]
            return serialize_records(replicas, requests["block"])

        requests_df = _map_partitions(
            word_messages.repartitionById(n_blocks, "address"),
            request_nodes,
            MESSAGE_SCHEMA,
        )
        node_messages = _map_shards(
            self.nodes,
            requests_df,
            NODE_REQUEST_DTYPE,
            n_shards,
            lookup_nodes,
            MESSAGE_SCHEMA,
        )
        return word_messages.toDF("block", "words").unionByName(
            node_messages.toDF("block", "nodes"), allowMissingColumns=True
        )


def _make_node_replicas(nodes: pa.Table, n: np.ndarray, width: int) -> np.ndarray:
    replicas = make_records(
        _node_replica_dtype(width),
        nodes["node"].to_numpy(),
        nodes["prior"].to_numpy(),
        n,
        0,
    )
    replicas["weights"][nodes["weights"].is_valid().to_numpy()] = deserialize_weights(
        nodes["weights"], width
    )
    return replicas


def _load_subtree(shared_model: SharedModel, message_tables: list[pa.Table]) -> Subtree:
    """Build a subtree from a block's messages. Empties `message_tables` to avoid holding the weights twice."""
    words, nodes = [], []
    while message_tables:
        messages = message_tables.pop(0)
        word_records = deserialize_records(messages["words"], WORD_DTYPE)
        words.append(pa.table({name: word_records[name] for name in WORD_DTYPE.names}))
        replicas = deserialize_records(
            messages["nodes"],
            _node_replica_dtype(shared_model.network.shape.embedding_size),
        )
        weights = serialize_weights(replicas["weights"], replicas["n"] > 0)
        nodes.append(
            pa.table(
                {
                    "node": replicas["node"].copy(),
                    "prior": replicas["prior"].copy(),
                    "weights": weights,
                }
            )
        )
    return shared_model.branches(pa.concat_tables(words), pa.concat_tables(nodes))


def _release_memory() -> None:
    """Release unused Arrow pool memory, which is otherwise unavailable to numpy and the executor's other workers."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _map_partitions(
    df: DataFrame, work: Callable, schema: StructType | str
) -> DataFrame:
    """Apply `work` to each partition's batches, then release memory because workers are reused across tasks."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def _n_shards(df: DataFrame, n_blocks: int) -> int:
    """Return a shard count that bounds both the table rows per shard and the records each receives from the blocks."""
    return max(n_blocks, math.ceil(df.count() / ROWS_PER_SHARD))


def _map_shards(
    df: DataFrame,
    messages: DataFrame,
    record_dtype: np.dtype,
    n_shards: int,
    work: Callable,
    schema: str,
) -> DataFrame:
    """Shard `df` by its first column and apply `work` to each shard's rows and the records routed to it."""

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            rows = pa.Table.from_batches(batches)
            batches.clear()
            rows, records = rows.select(columns).filter(
                rows["parcel"].is_null()
            ), deserialize_records(rows["parcel"], record_dtype)
            _release_memory()
            yield from work(rows, records)

    columns = df.columns
    sharded_df = df.withColumn("address", pmod(columns[0], lit(n_shards)).cast("int"))
    combined_df = sharded_df.unionByName(messages, allowMissingColumns=True)
    return _map_partitions(
        combined_df.repartitionById(n_shards, "address"), process_shard, schema
    )


def _choose_n_blocks(spark: SparkSession, n_bytes: float) -> int:
    """Return a block count that bounds the block size and uses all cores, unless the input is small."""
    cores = spark.sparkContext.defaultParallelism
    min_blocks = math.ceil(n_bytes / BLOCK_BYTES)
    return max(
        min_blocks,
        min(
            cores * math.ceil(min_blocks / cores),
            math.ceil(n_bytes / SMALL_BLOCK_BYTES),
        ),
    )


def _block_id(docs: DataFrame, n_blocks: int) -> Column:
    hash_columns = [name for name in docs.columns if name.lower() in ("doc_id", "text")]
    return pmod(xxhash64(*hash_columns), lit(n_blocks)).cast("int").alias("block")


def _sum_word_counts(tallies: np.ndarray) -> np.ndarray:
    """Return one `WORD_COUNT_DTYPE` record per word, with its counts summed."""
    codes, words = pd.factorize(tallies["word"], size_hint=len(tallies) // 4)
    indices = np.empty(len(words), np.intp)
    counts = np.zeros(len(words), np.int64)
    indices[codes] = np.arange(len(codes))
    np.add.at(counts, codes, tallies["n"].copy())
    totals = tallies.take(indices)
    totals["n"] = counts
    return totals


def _count_words_per_block(texts: DataFrame, n_blocks: int) -> DataFrame:
    """Return each block's distinct words with spelling codes and counts, plus a zero-count record per spelling code."""

    def concat_records(parts: list[np.ndarray]) -> np.ndarray:
        return np.frombuffer(b"".join(parts), WORD_COUNT_DTYPE)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            block = batch["block"][0].as_py()
            for words in (
                TokenizedTexts(chunk, ALPHANUMERIC_TABLE)
                for chunk in chunk_texts(batch["text"])
            ):
                codes, hashes = pd.factorize(words.hashes.view(np.int64))
                indices = np.empty(len(hashes), np.intp)
                indices[codes] = np.arange(len(codes))
                pending.append(
                    make_records(
                        WORD_COUNT_DTYPE,
                        hashes,
                        spelling_codes(words, indices),
                        np.bincount(codes),
                        block,
                    )
                )
                if sum(map(len, pending[1:])) >= MAX_BUFFERED_WORD_COUNTS:
                    pending = [_sum_word_counts(concat_records(pending))]
        if pending:
            counts = _sum_word_counts(concat_records(pending))
            counts = _sum_word_counts(
                concat_records(
                    [
                        make_records(
                            WORD_COUNT_DTYPE, np.unique(counts["spelling"]), 0, 0, block
                        ),
                        counts,
                    ]
                )
            )
            yield from serialize_records(counts, counts["word"] % n_blocks)

    blocks = texts.select("block", "text").repartitionById(n_blocks, "block")
    return materialize(_map_partitions(blocks, count_words, MESSAGE_SCHEMA))


def _aggregate_word_counts(tallies: BlockWordCounts) -> DataFrame:
    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            totals = _sum_word_counts(
                deserialize_records(
                    pa.Table.from_batches(batches)["parcel"], WORD_COUNT_DTYPE
                )
            )
            yield pa.record_batch(
                {
                    name: totals[name][totals["n"] > 0]
                    for name in ("word", "n", "spelling")
                }
            )

    shards = tallies.parcels.repartitionById(tallies.n_blocks, "address")
    return _map_partitions(
        shards, aggregate_shard, "word bigint, n bigint, spelling int"
    )


def _release_shuffle_files(spark: SparkSession) -> None:
    """Force garbage collection, since Spark keeps finished jobs' shuffle files until their plans are collected."""
    gc.collect()
    spark._jvm.System.gc()


def _map_blocks(
    shared_model: SharedModel,
    messages: DataFrame,
    texts: DataFrame,
    n_blocks: int,
    work: Callable,
    schema: StructType | str,
) -> DataFrame:
    """Apply `work` to the subtree and streamed texts of each of `n_blocks` consecutive blocks, one task per block."""

    def process_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        message_tables = []
        for batch in batches:
            n_messages = batch["is_text"].false_count
            message_tables.append(pa.Table.from_batches([batch.slice(0, n_messages)]))
            if n_messages < len(batch):
                subtree = _load_subtree(shared_model, message_tables)
                _release_memory()
                yield from work(subtree, chain([batch.slice(n_messages)], batches))

    tagged_texts = texts.withColumn("is_text", lit(True))
    combined_df = messages.withColumn("is_text", lit(False)).unionByName(
        tagged_texts, allowMissingColumns=True
    )
    return _map_partitions(
        combined_df.repartitionById(n_blocks, "block").sortWithinPartitions("is_text"),
        process_block,
        schema,
    )


def _init_frequency_model(
    tallies: BlockWordCounts, shape: Architecture, seed: int
) -> LanguageModel:
    """Build an untrained model initialized from word frequencies."""
    counts = materialize(_aggregate_word_counts(tallies))
    top_words = counts.orderBy(desc("n"), "word").limit(shape.n_tokens - 1).toArrow()
    top_words = top_words.sort_by([("n", "descending"), ("word", "ascending")])
    n = col("n")
    word = col("word")
    is_tail = lit(True)
    if len(top_words):
        last_n = top_words["n"][-1].as_py()
        last_word = top_words["word"][-1].as_py()
        is_tail = (n < last_n) | (n == last_n) & (word > last_word)
    has_leaf = is_tail & (n >= shape.min_count)

    words = counts.select("word", "n", lit(True).alias("is_word"))
    rare_by_spelling = counts.where(is_tail & ~has_leaf).groupBy(
        col("spelling").alias("word")
    )
    spelling_counts = rare_by_spelling.agg(
        F.sum("n").alias("n"), lit(False).alias("is_word")
    )
    leaves, metrics = materialize_with_metrics(
        words.where(has_leaf).union(spelling_counts).withColumn("rarity", -n),
        n_leaves=count("*"),
        total=F.sum("n"),
    )
    # Order leaves by frequency so that the more frequent words share most of their ancestors.
    ranked = plan_ordering(leaves, None, ["rarity", "word"]).scan(
        leaves, running={"rank": lit(1)}
    )
    indexed_leaves = ranked.select(
        *words.columns,
        (col("rank") + metrics["n_leaves"] - 1).cast("bigint").alias("leaf"),
    )
    words = materialize(
        indexed_leaves.unionByName(words.where(~has_leaf), allowMissingColumns=True)
    )

    n_others = metrics["total"] or 0
    network = WindowNetwork(
        np.append(top_words["n"].to_numpy(), max(1, n_others)), shape
    )
    shared_model = SharedModel(
        top_words["word"].to_numpy(),
        network,
        network.initial_weights(seed),
        n_others,
        seed,
    )
    return LanguageModel(
        shared_model, words, materialize(_init_nodes(words, metrics["n_leaves"]))
    )


def _init_nodes(words: DataFrame, n_leaves: int) -> DataFrame:
    """Build the internal nodes, each with the count-based log-odds of its right child as its prior."""
    path = array(
        *(shiftright("leaf", level) for level in range(n_leaves.bit_length() + 1))
    )
    edges = (
        words.where(col("leaf").isNotNull())
        .select("n", explode(path).alias("child"))
        .where("child > 1")
    )
    right_count = F.sum(col("n") * (col("child") % 2))
    prior = log(right_count / (F.sum("n") - right_count)).cast("float").alias("prior")
    return edges.groupBy(shiftright("child", 1).alias("node")).agg(
        prior, lit(None).cast("binary").alias("weights")
    )


def _average_node_replicas(
    nodes: DataFrame, messages: DataFrame, width: int, n_shards: int
) -> DataFrame:
    """Average each node's replicas, weighted by usage count. Nodes without replicas are unchanged."""

    def average_shard(
        current_nodes: pa.Table, replicas: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        order = np.argsort(replicas["node"], kind="stable")
        starts, _ = find_runs(replicas["node"][order])
        updated_ids = pd.Index(replicas["node"][order[starts]])
        yield from current_nodes.filter(
            updated_ids.get_indexer(current_nodes["node"].to_numpy()) < 0
        ).to_batches()
        for chunk in map(replicas.take, np.split(order, starts[::NODES_PER_CHUNK])[1:]):
            run_starts, n_replicas = find_runs(chunk["node"])
            keys = np.repeat(np.arange(len(run_starts)), n_replicas)
            keys, _, sums = weighted_run_sums(
                keys, chunk["n"], chunk["weights"].astype(np.float32)
            )
            rows = run_starts[keys]
            mean = sums / np.add.reduceat(chunk["n"], run_starts)[keys, None]
            yield pa.record_batch(
                [chunk["node"][rows], chunk["prior"][rows], serialize_weights(mean)],
                schema=current_nodes.schema,
            )

    return _map_shards(
        nodes,
        messages,
        _node_replica_dtype(width),
        n_shards,
        average_shard,
        NODE_SCHEMA,
    )


def _train_round(
    model: LanguageModel,
    texts: DataFrame,
    word_messages: DataFrame,
    n_blocks: int,
    learning_rate: float,
) -> LanguageModel:
    """Run Adagrad on each block and average the results, weighted by word count."""
    shared_model = model.trunk
    width = model.network.shape.embedding_size
    n_shards = _n_shards(model.nodes, n_blocks)

    def serialize_used_nodes(subtree: Subtree) -> Iterator[pa.Table]:
        for nodes in subtree.used():
            replicas = _make_node_replicas(nodes, nodes["n"].to_numpy(), width)
            yield from map(
                pa.table, serialize_records(replicas, replicas["node"] % n_shards)
            )

    def train_block(
        subtree: Subtree, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        optimizer = Adagrad(shared_model.weights, learning_rate)
        n_words = 0
        weights = optimizer.weights
        gradient = optimizer.gradient
        for chunk in (
            chunk for batch in batches for chunk in chunk_texts(batch["text"])
        ):
            minibatches, in_leaf_log_probs = shared_model.read(chunk, subtree)
            n_words += len(in_leaf_log_probs.values)
            for tokens, leaves in minibatches:
                shared_model.network.log_probabilities(
                    weights, tokens, gradient, LeafBatch(subtree, leaves, learning_rate)
                )
                optimizer.step()
        if n_words:
            starts = np.arange(0, len(weights), WEIGHTS_PER_ROW, dtype=np.int32)
            dense = pa.ListArray.from_arrays([*starts.tolist(), len(weights)], weights)
            dense_table = pa.table(
                {
                    "n": np.full(len(starts), float(n_words)),
                    "start": starts,
                    "dense": dense,
                }
            )
            for table in chain(serialize_used_nodes(subtree), [dense_table]):
                yield from pa.concat_tables(
                    [arrow_schema.empty_table(), table], promote_options="default"
                ).to_batches()

    output_schema = StructType.fromDDL(
        f"{MESSAGE_SCHEMA}, n double, start int, dense array<float>"
    )
    arrow_schema = to_arrow_schema(output_schema)
    weighted_mean = vector_to_array(
        Summarizer.mean(array_to_vector(col("dense")), col("n")), "float32"
    )
    # Replicas are cleaned up when the round ends. Only their average is materialized in the caller's scope.
    spark = texts.sparkSession
    caller_context = copy_context()
    with scratch_scope(spark):
        replicas_df = materialize(
            _map_blocks(
                shared_model,
                model.with_nodes(word_messages, n_blocks),
                texts,
                n_blocks,
                train_block,
                output_schema,
            )
        )
        _release_shuffle_files(spark)
        weights_by_offset = (
            replicas_df.where("start >= 0").repartition("start").groupBy("start")
        )
        averaged = (
            weights_by_offset.agg(weighted_mean.alias("dense"))
            .toArrow()
            .sort_by("start")
        )
        if not len(averaged):
            return model
        nodes = _average_node_replicas(
            model.nodes,
            replicas_df.select("address", "parcel").dropna(),
            width,
            n_shards,
        )
        weights = averaged["dense"].combine_chunks().flatten().to_numpy()
        return LanguageModel(
            replace(shared_model, weights=weights),
            model.words,
            caller_context.run(materialize, nodes),
        )


def count_block_words(
    docs: DataFrame, shares: int = TrainingConfig.shares
) -> BlockWordCounts:
    """Count the words of all texts per block. This is the first step of both training and scoring."""
    limit_arrow_batch_size(docs.sparkSession)
    n_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 1
    n_blocks = _choose_n_blocks(docs.sparkSession, n_bytes / shares) * shares
    return BlockWordCounts(
        _count_words_per_block(
            docs.select("text", _block_id(docs, n_blocks)), n_blocks
        ),
        n_blocks,
        n_bytes,
    )


def fit_language_model(
    docs: DataFrame,
    shape: Architecture | None = None,
    training: TrainingConfig | None = None,
    tallies: BlockWordCounts | None = None,
) -> LanguageModel:
    """Train on the full `text` of every row, including duplicate rows. Null and empty texts are ignored.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. The weights vary slightly
    with row order and core count. If the corpus has no words, the model assigns every word probability 1.
    Pass `tallies` to reuse word counts computed for the same documents and the same `shares`.
    """
    spark = docs.sparkSession
    training = training or TrainingConfig()
    if tallies and tallies.n_blocks % training.shares:
        raise ValueError(
            f"the tallies' {tallies.n_blocks} blocks do not make {training.shares} equal shares"
        )
    with scratch_scope(spark):
        tallies = tallies or count_block_words(docs, training.shares)
        n_blocks = tallies.n_blocks // training.shares
        texts = docs.select("text", _block_id(docs, tallies.n_blocks))
        model = _init_frequency_model(tallies, shape or Architecture(), training.seed)
        word_messages = model.words_for(tallies, tallies.n_blocks)
        for step in range(training.epochs * training.shares):
            _release_shuffle_files(spark)
            first_block, learning_rate = (
                step % training.shares * n_blocks,
                training.learning_rate / math.sqrt(step + 1),
            )
            text_filter, message_filter = (
                col(name).between(first_block, first_block + n_blocks - 1)
                for name in ("block", "address")
            )
            model = _train_round(
                model,
                texts.where(text_filter),
                word_messages.where(message_filter),
                n_blocks,
                learning_rate,
            )
        words = materialize_result(spark, lambda: model.words)
        nodes = materialize_result(spark, lambda: model.nodes)
    return LanguageModel(model.trunk, words, nodes)


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Write a model to a new folder, so that a model trained on a trusted corpus can score later crawls."""
    shared_model = model.trunk
    metadata = {
        "counts": shared_model.network.counts,
        "shape": astuple(shared_model.network.shape),
        "n_others": shared_model.n_others,
    }
    save_arrays(
        spark,
        folder,
        commonest=shared_model.commonest,
        weights=shared_model.weights,
        seed=shared_model.seed,
        **metadata,
    )
    # Spark skips underscore-prefixed folders, so these tables do not interfere with loading the arrays.
    model.words.write.parquet(f"{folder}/_tables/words")
    model.nodes.write.parquet(f"{folder}/_tables/nodes")


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    arrays = load_arrays(spark, folder)
    network = WindowNetwork(arrays["counts"], Architecture(*arrays["shape"].tolist()))
    shared_model = SharedModel(
        arrays["commonest"],
        network,
        arrays["weights"],
        int(arrays["n_others"]),
        int(arrays["seed"]),
    )
    return LanguageModel(
        shared_model,
        *(
            spark.read.parquet(f"{folder}/_tables/{name}")
            for name in ("words", "nodes")
        ),
    )


def score_documents(
    docs: DataFrame, model: LanguageModel, tallies: BlockWordCounts | None = None
) -> DataFrame:
    """Add `n_tokens`, `pseudo_log_likelihood` (summed over all words) and `pseudo_perplexity` (lower is more likely).

    A text that is null or has no words gets 0 tokens, a log-likelihood of 0 and a null perplexity. Rows are scored
    independently, regardless of id. All other columns pass through unchanged, and empty input gives empty output.
    `docs` is evaluated more than once, so it must be deterministic. Pass `tallies` to reuse word counts computed
    for the same documents.
    """
    spark = docs.sparkSession
    shared_model = model.trunk
    scores_col = unused_column_name(docs)

    def score_block(
        subtree: Subtree, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_log_probs = (
                shared_model.log_probabilities(texts, subtree)
                for texts in chunk_texts(batch["row"].field(text_index))
            )
            chunk_scores = [
                (log_probs.counts, log_probs.reduce(np.add))
                for log_probs in chunk_log_probs
            ]
            n_tokens, log_likelihood = (
                np.concatenate(column) for column in zip(*chunk_scores, strict=True)
            )
            perplexity = pa.array(
                np.exp(-log_likelihood / np.maximum(n_tokens, 1)), mask=n_tokens == 0
            )
            field_names = ["n_tokens", "pseudo_log_likelihood", "pseudo_perplexity"]
            scores = pa.StructArray.from_arrays(
                [pa.array(n_tokens), pa.array(log_likelihood), perplexity], field_names
            )
            yield pa.record_batch({"row": batch["row"], scores_col: scores})

    tallies = tallies or count_block_words(docs, shares=1)
    # Training may have needed smaller blocks. Merge them to shuffle fewer replicas of the weights.
    min_blocks = min(_choose_n_blocks(spark, tallies.text_bytes), tallies.n_blocks)
    n_blocks = next(
        n for n in range(min_blocks, tallies.n_blocks + 1) if tallies.n_blocks % n == 0
    )
    text_index = [name.lower() for name in docs.columns].index("text")
    _release_shuffle_files(spark)
    messages = model.with_nodes(model.words_for(tallies, n_blocks), n_blocks)
    _release_shuffle_files(spark)
    row_schema = docs.schema.toNullable()
    texts = docs.select(
        struct("*").cast(row_schema).alias("row"), _block_id(docs, n_blocks)
    )
    output_schema = (
        StructType()
        .add("row", row_schema)
        .add(scores_col, StructType.fromDDL(SCORE_SCHEMA))
    )
    scored_df = _map_blocks(
        shared_model, messages, texts, n_blocks, score_block, output_schema
    )
    return with_struct_fields(
        scored_df.select("row.*", scores_col), col(scores_col)
    ).drop(scores_col)
