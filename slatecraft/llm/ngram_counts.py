"""Corpus-wide counts of the n-grams ending at each token, without broadcasting or collecting them.

Documents are tokenized once and packed into blocks of a few megabytes. Each block sends its distinct
n-grams and local counts as requests to the nodes that aggregate their hash ranges, and receives the
global counts in the same order. The number of nodes scales with the token count. When it exceeds the
maximum fan-out, counts are aggregated in levels, each covering more blocks and a narrower hash range.
The row count per level therefore grows linearly with the corpus, while the data per node stays
bounded regardless of word frequency skew.
"""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from slatecraft.llm.batches import (
    GOLDEN_RATIO_64,
    to_list_array,
    flatten_lists,
    chunk_by_size,
    mix_hash64,
    lengths_to_offsets,
)
from slatecraft.llm.text import text_or_empty
from slatecraft.session import ScratchSpace, checkpoint_and_measure

_BLOCK_BYTES = 6 << 20
_SHARD_TOKENS = 1 << 19
# Maximum fan-out: a block or node splits its n-grams into at most this many requests.
_MAX_FAN = 1024
_REQUEST_SCHEMA = "sender long, node long, hashes array<long>, counts array<{}>"
_RESPONSE_SCHEMA = "sender long, node long, counts array<long>"


def _pack_documents(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenize documents and pack them into one row. A trailing space yields the empty end token."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(docs["text"]))
    terminated = pc.binary_join_element_wise(
        trimmed, pc.if_else(pc.equal(trimmed, ""), "", " "), ""
    )
    tokens = pc.ascii_split_whitespace(terminated)
    encoded = pc.list_flatten(tokens).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.binary()).to_pylist()
    n_docs = np.array([len(docs)])
    return pa.record_batch(
        {
            "doc_ids": to_list_array(docs["doc_id"], n_docs),
            "is_training": to_list_array(docs["is_training"], n_docs),
            "lengths": to_list_array(
                pc.list_value_length(tokens).cast(pa.int64()), n_docs
            ),
            "vocabulary": [b"".join(map(xxhash.xxh64_digest, vocabulary))],
            "tokens": [
                pa.compress(encoded.indices.to_numpy().tobytes(), "zstd", asbytes=True)
            ],
        }
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from map(
            _pack_documents,
            chunk_by_size(batch, pc.binary_length(batch["text"]), _BLOCK_BYTES),
        )


class DocumentBlock:
    """The documents decoded from one packed row, with their tokens concatenated."""

    def __init__(self, row: pa.Table | pa.RecordBatch):
        self.doc_ids = row["doc_ids"][0].values
        self.is_training = flatten_lists(row["is_training"])[0]
        self.lengths = flatten_lists(row["lengths"])[0]
        self._vocabulary = np.frombuffer(row["vocabulary"][0].as_py(), np.uint64)
        decompressed = pa.decompress(
            row["tokens"][0].as_buffer(), 4 * self.lengths.sum(), "zstd"
        )
        self._tokens = np.frombuffer(decompressed, np.int32)

    def per_token(self, values: np.ndarray) -> np.ndarray:
        """Repeat each document's value once per token."""
        return np.repeat(values, self.lengths)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token within each document, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[lengths_to_offsets(self.lengths)] = fill_value
        return shifted

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct n-gram hashes and the index of the one ending at each token."""
        if n == 1:
            unique_hashes, inverse = np.unique(self._vocabulary, return_inverse=True)
            return unique_hashes, inverse.astype(np.int32)[self._tokens]
        hashes = token_hashes = self._vocabulary[self._tokens]
        for _ in range(n - 1):
            hashes = mix_hash64(
                self.previous(hashes, 0) * GOLDEN_RATIO_64 + token_hashes
            )
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        return unique_hashes, inverse.astype(np.int32)


def _sum_counts_by_hash(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a node's sorted distinct hashes, their total counts, and each entry's index into them."""
    hashes, inverse = np.unique(
        flatten_lists(requests["hashes"])[0].view(np.uint64), return_inverse=True
    )
    return (
        hashes,
        np.bincount(inverse, flatten_lists(requests["counts"])[0]).astype(np.int64),
        inverse,
    )


@dataclass(frozen=True)
class AggregationLevel:
    """A level with one node per combination of `n_shards` hash ranges and `n_groups` block groups."""

    n_shards: int
    n_groups: int

    def parcels(
        self, sender: int, group: int, hashes: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Partition a sender's sorted `hashes` and `counts` into requests to its group's nodes."""
        shards, sizes = np.unique(
            (hashes >> 32) * self.n_shards >> 32, return_counts=True
        )
        return pa.record_batch(
            {
                "sender": np.full(len(shards), sender, np.int64),
                "node": shards.view(np.int64) * self.n_groups + group % self.n_groups,
                "hashes": to_list_array(hashes.view(np.int64), sizes),
                "counts": to_list_array(counts, sizes),
            }
        )

    def receive(self, below: DataFrame) -> DataFrame:
        """Build this level's requests by aggregating those of the level below."""

        def aggregate_and_forward(requests: pa.Table) -> pa.Table:
            # This level's group count divides the lower level's, so the node id also gives the group.
            node, (hashes, totals, _) = requests["node"][
                0
            ].as_py(), _sum_counts_by_hash(requests)
            return pa.Table.from_batches([self.parcels(node, node, hashes, totals)])

        return below.groupBy("node").applyInArrow(
            aggregate_and_forward, _REQUEST_SCHEMA.format("long")
        )


def plan_levels(n_tokens: int) -> list[AggregationLevel]:
    """Plan the fewest levels, with equal node counts, needed to merge all blocks into one group."""
    n_nodes = 1 + n_tokens // _SHARD_TOKENS
    depth = next(depth for depth in itertools.count(1) if _MAX_FAN**depth >= n_nodes)
    fan_out = next(
        fan_out for fan_out in itertools.count(1) if fan_out**depth >= n_nodes
    )
    return [
        AggregationLevel(fan_out**level, fan_out ** (depth - level))
        for level in range(1, depth + 1)
    ]


def build_level_requests(
    blocks: DataFrame, n: int, levels: list[AggregationLevel]
) -> list[DataFrame]:
    """Return each level's requests: the n-grams sent to its nodes, with their training counts."""

    def build_block_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            block = DocumentBlock(row)
            sender = row["block"][0].as_py()
            hashes, inverse = block.grams(n)
            counts = np.bincount(
                inverse[block.per_token(block.is_training)], minlength=len(hashes)
            )
            group = xxhash.xxh64_intdigest(b"%d" % sender)
            yield levels[0].parcels(sender, group, hashes, counts.astype(np.int32))

    level_requests = [
        blocks.mapInArrow(build_block_requests, _REQUEST_SCHEMA.format("int"))
    ]
    for level in levels[1:]:
        level_requests.append(level.receive(level_requests[-1]))
    return level_requests


def _build_responses(requests: pa.Table, counts: np.ndarray) -> pa.Table:
    sizes = pc.list_value_length(requests["hashes"]).to_numpy()
    return requests.select(["sender", "node"]).append_column(
        "counts", to_list_array(counts, sizes)
    )


def _respond_from_top_level(requests: pa.Table) -> pa.Table:
    """Build a top-level node's responses, with its distinct training n-gram count in the first row."""
    _, totals, inverse = _sum_counts_by_hash(requests)
    n_distinct = np.count_nonzero(totals) * (np.arange(len(requests)) == 0)
    return _build_responses(requests, totals[inverse]).append_column(
        "n_distinct", [n_distinct]
    )


def _propagate_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
    """Build a lower-level node's responses from those it received from the level above."""
    totals, (*_, inverse) = flatten_lists(responses.sort_by("node")["counts"])[
        0
    ], _sum_counts_by_hash(requests)
    return _build_responses(requests, totals[inverse])


def _resolve_corpus_counts(
    level_requests: list[DataFrame], scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return the responses to the blocks' requests and the number of distinct training n-grams."""
    *lower_requests, top_requests = level_requests
    top_responses = top_requests.groupBy("node").applyInArrow(
        _respond_from_top_level, f"{_RESPONSE_SCHEMA}, n_distinct long"
    )
    responses, metrics = checkpoint_and_measure(
        top_responses, "sum(n_distinct) AS n", save=scratch.save
    )
    for requests in reversed(lower_requests):
        cogrouped = requests.groupBy("node").cogroup(responses.groupBy("sender"))
        responses = scratch.save(
            cogrouped.applyInArrow(_propagate_responses, _RESPONSE_SCHEMA)
        )
    return responses, metrics["n"] or 0


@dataclass(frozen=True)
class TrainingSize:
    """Document, token and distinct token counts of the training set."""

    n_docs: int
    n_tokens: int
    n_distinct: int


# One tuple per n-gram order, starting at 1: the corpus-wide count of each of a block's n-grams, and
# the index of the n-gram ending at each token.
Counts = list[tuple[np.ndarray, np.ndarray]]


class CountedCorpus:
    """Documents with n-gram counts up to `order`, computed over the `is_training` documents.

    Each document is tokenized into ASCII-lowercased words followed by one end token. N-grams are
    identified by 64-bit hashes and never cross document boundaries.
    """

    def __init__(
        self, docs: DataFrame, is_training: Column, order: int, scratch: ScratchSpace
    ):
        self.order = order
        self.id_type = docs.select("doc_id").schema[0].dataType.simpleString()
        texts = docs.select(
            "doc_id",
            is_training.eqNullSafe(True).alias("is_training"),
            text_or_empty().alias("text"),
        )
        schema = f"""doc_ids array<{self.id_type}>, is_training array<boolean>,
            lengths array<long>, vocabulary binary, tokens binary"""
        packed = texts.mapInArrow(_pack_blocks, schema)
        self._blocks = scratch.save(
            packed.withColumn("block", monotonically_increasing_id())
        )
        total_tokens, n_training_docs, n_training_tokens = (
            self._blocks.selectExpr("inline(arrays_zip(is_training, lengths))")
            .selectExpr(
                "sum(lengths)",
                "count_if(is_training)",
                "sum(if(is_training, lengths, 0))",
            )
            .first()
        )
        levels = plan_levels(total_tokens or 0)
        responses_by_order = []
        n_distinct = []
        for n in range(1, order + 1):
            responses, n_grams = _resolve_corpus_counts(
                build_level_requests(self._blocks, n, levels), scratch
            )
            responses_by_order.append(
                responses.selectExpr("sender AS block", f"{n} AS n", "node", "counts")
            )
            n_distinct.append(n_grams)
        self._replies = reduce(DataFrame.union, responses_by_order)
        self.size = TrainingSize(n_training_docs, n_training_tokens or 0, n_distinct[0])

    def map_blocks(
        self, func: Callable[[DocumentBlock, Counts], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to every block and its n-gram counts."""
        order = self.order

        def process_block(row: pa.Table, responses: pa.Table) -> pa.Table:
            block, counts = DocumentBlock(row), []
            for n in range(1, order + 1):
                ngram_responses = responses.filter(pc.equal(responses["n"], n)).sort_by(
                    "node"
                )
                counts.append(
                    (flatten_lists(ngram_responses["counts"])[0], block.grams(n)[1])
                )
            return func(block, counts)

        cogrouped = self._blocks.groupBy("block").cogroup(
            self._replies.groupBy("block")
        )
        return cogrouped.applyInArrow(process_block, schema)
