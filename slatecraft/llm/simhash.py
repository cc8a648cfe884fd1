"""SimHash near-duplicate detection using the anchor-points algorithm (Afrati et al., 2014).

Anchors are the 64-bit values whose set-bit positions XOR to 0: a Hamming code with one free bit and
covering radius 1. Each fingerprint is bucketed by its nearest anchor (`home`) and probes the
anchors within the covering radius plus the distance threshold, which covers the bucket of every
near duplicate. Fingerprints are deduplicated first, so a bucket holds at most 64 rows regardless
of corpus size or the number of exact duplicates.
"""

import functools
import itertools
import operator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    broadcast,
    coalesce,
    col,
    expr,
    shiftleft,
)

from slatecraft.llm.components import find_connected_components
from slatecraft.llm.corpus import doc_key, select_documents, get_temp_column_name
from slatecraft.llm.text import text_or_empty
from slatecraft.operators.groups import join_lookup
from slatecraft.session import ScratchSpace, checkpoint_and_measure, write_and_reread

COVERING_RADIUS = 1
# Each fingerprint has 33 candidate anchors at distance 1, 684 at 2 and 10,611 at 3.
MAX_DISTANCE = 3
_HASH_SEED = 42
_VISITS_PER_TASK = 8_000_000


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash by bitwise majority vote over the shingles' XXH64 hashes.

    Tied bits are 0, and only ASCII letters are lowercased. A text with fewer than `shingle_words`
    words forms a single shingle; a text with no words hashes to 0.
    """
    words = text.lower().split()
    shifted = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    digests = b"".join(map(xxhash.xxh64_digest, shingles, itertools.repeat(_HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    votes = bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(votes > len(bits) // 2), signed=True)


def fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the document key `doc` and SimHash `fingerprint` for each row."""

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint = simhash(text_or_empty().cast("binary"))
    return docs.select(doc_key().alias("doc"), fingerprint.alias("fingerprint"))


def _syndrome(fingerprint: Column) -> Column:
    """Return the XOR of the set-bit positions, which is the bit to flip to reach an anchor."""
    parities = []
    for bit in range(6):
        mask = sum(1 << position for position in range(64) if position >> bit & 1) - (
            1 << 64
        )
        parities.append(shiftleft(bit_count(fingerprint.bitwiseAND(mask)) % 2, bit))
    return functools.reduce(operator.add, parities)


def _build_flip_masks(spark: SparkSession, radius: int) -> tuple[DataFrame, int]:
    """Return all XOR masks of up to `radius` set bits with their syndromes, and the mask count."""
    bit_sets = [
        bits for n in range(radius + 1) for bits in itertools.combinations(range(64), n)
    ]
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)
    syndromes = np.array(
        [functools.reduce(operator.xor, bits, 0) for bits in bit_sets], np.int32
    )
    return spark.createDataFrame(pa.table({"syndrome": syndromes, "flip": masks})), len(
        bit_sets
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, n_rows: int, max_distance: int
) -> DataFrame:
    """Find all fingerprint pairs (`node` > `other`) within Hamming distance `max_distance`.

    The input must hold `n_rows` distinct fingerprints. To avoid matching a pair in both of its
    buckets, each fingerprint probes only anchors greater than or equal to its own.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be between 0 and {MAX_DISTANCE}.")
    spark = fingerprints.sparkSession
    masks, n_masks = _build_flip_masks(spark, COVERING_RADIUS + max_distance)
    anchored = fingerprints.withColumn(
        "syndrome", _syndrome(col("fingerprint"))
    ).selectExpr(
        "*", "fingerprint ^ if(syndrome = 0, 0L, shiftleft(1L, syndrome)) AS home"
    )
    # Size partitions by the join's output, which is hundreds of times larger than its input.
    probes = (
        anchored.repartition(
            1 + n_rows * n_masks // 64 // _VISITS_PER_TASK, "fingerprint"
        )
        .join(broadcast(masks), "syndrome")
        .filter("fingerprint ^ flip >= home")
        .selectExpr("fingerprint ^ flip AS anchor", "fingerprint AS visitor")
    )
    buckets = anchored.selectExpr("home AS anchor", "fingerprint AS host").hint(
        "shuffle_hash"
    )
    matches = probes.join(buckets, "anchor").filter(
        bit_count(expr("visitor ^ host")).between(1, max_distance)
    )
    return matches.selectExpr(
        "greatest(visitor, host) AS node", "least(visitor, host) AS other"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Returns `doc`, `doc_id`, `fingerprint`, `component_id` and `first_doc` for each row.
    `component_id` is the group's smallest `doc_id` (null only if all its IDs are null), and
    `first_doc` is the key of that canonical document. Texts with no words have fingerprint 0 and
    are matched like any other.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        doc_fingerprints = scratch.save(fingerprint_documents(docs, shingle_words))
        first_doc_expr = expr(
            "min(struct(doc.doc_id IS NULL AS is_nameless, doc)) AS first"
        )
        distinct_fingerprints, metrics = checkpoint_and_measure(
            doc_fingerprints.groupBy("fingerprint").agg(first_doc_expr),
            "count(1) AS n",
            save=scratch.save,
        )
        edges = find_near_duplicate_pairs(
            distinct_fingerprints.select("fingerprint"), metrics["n"], max_distance
        )
        roots = find_connected_components(edges, scratch).withColumnRenamed(
            "node", "fingerprint"
        )

        def add_root(df: DataFrame) -> DataFrame:
            root = coalesce("root", "fingerprint")
            return df.join(roots, "fingerprint", "left").withColumn("root", root)

        canonical_docs = (
            add_root(distinct_fingerprints)
            .groupBy("root")
            .agg(F.min("first").doc.alias("first_doc"))
        )
        return write_and_reread(
            join_lookup(
                add_root(doc_fingerprints), canonical_docs, ["root"]
            ).selectExpr(
                "doc",
                "doc.doc_id",
                "fingerprint",
                "first_doc.doc_id AS component_id",
                "first_doc",
            )
        )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep exactly one row, the canonical document, per group from `find_near_duplicate_groups`.

    Text is sorted only for canonical documents with duplicate rows. The rest just go through an
    anti-join against the excluded keys, which Spark broadcasts if there are few enough.
    """
    row_counts = (
        find_near_duplicate_groups(docs, **settings).groupBy("doc", "first_doc").count()
    )
    duplicates = write_and_reread(row_counts.filter("doc != first_doc OR count > 1"))
    repeated_keys = duplicates.filter("doc = first_doc").select("doc")
    key_col = get_temp_column_name(docs)

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        keyed_docs = docs.withColumn(key_col, doc_key())
        return keyed_docs.join(
            keys.select(col("doc").alias(key_col)), key_col, how
        ).drop(key_col)

    deduplicated = select_documents(
        filter_by_keys(repeated_keys, "left_semi"), repeated_keys
    )
    return filter_by_keys(duplicates, "left_anti").union(deduplicated)
