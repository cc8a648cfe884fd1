"""Collocations: frequent phrases whose parts rarely occur separately."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, expr

from slatecraft.functions import exprs
from slatecraft.llm.frequent_phrases import find_frequent_phrases
from slatecraft.operators.groups import top_k_per_group

_PHRASE_KEYS = ["lang", "phrase"]


def _widen_count(count: str) -> str:
    """Cast a count to a decimal wide enough that products in this module cannot overflow."""
    return f"cast({count} AS decimal(20, 0))"


def _drop_subsumed_phrases(candidates: DataFrame, absorbed_percent: int) -> DataFrame:
    """Drop candidates contained in a longer one with at least `absorbed_percent` of their count."""
    subphrases = """flatten(transform(sequence(2, size(words) - 1), length ->
        transform(sequence(1, size(words) - length + 1), at -> slice(words, at, length))))"""
    parent_counts = (
        candidates.filter("size(words) > 2")
        .selectExpr("lang", "a", f"explode({subphrases}) AS part")
        .groupBy("lang", array_join("part", " ").alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    is_subsumed = (
        f"100 * {_widen_count('longer')} >= {absorbed_percent:d} * {_widen_count('a')}"
    )
    return candidates.join(parent_counts, _PHRASE_KEYS, "left").filter(
        f"({is_subsumed}) IS NOT TRUE"
    )


def _get_min_split_scores(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each candidate's minimum `score` over all splits, with that split's `l` and `r`."""
    sides = "array(slice(words, 1, k), slice(words, k + 1, size(words)))"
    parts = (
        candidates.selectExpr("*", "explode(sequence(1, size(words) - 1)) AS k")
        .selectExpr(*_PHRASE_KEYS, "a", "k", f"posexplode({sides}) AS (side, part)")
        .withColumn("part", array_join("part", " "))
    )
    score = f"2000000 * {_widen_count('a')} DIV ({_widen_count('l')} + {_widen_count('r')}) AS score"
    return (
        parts.join(
            counts.selectExpr("lang", "phrase AS part", "count"), ["lang", "part"]
        )
        .groupBy(*_PHRASE_KEYS, "a", "k")
        .agg(
            *exprs(
                "max(if(side = 0, count, NULL)) AS l",
                "max(if(side = 1, count, NULL)) AS r",
            )
        )
        .groupBy(*_PHRASE_KEYS, "a")
        .agg(expr(f"min(struct({score}, k, l, r)) AS cut"))
        .select(*_PHRASE_KEYS, "a", "cut.*")
    )


def rank_collocations(
    counts: DataFrame, top: int = 2000, absorbed_percent: int = 80
) -> DataFrame:
    """Return the `top` collocations per language from the output of `find_frequent_phrases`.

    A phrase with count `a`, split into parts with counts `l` and `r`, has the Dice coefficient
    `2 * a / (l + r)`. Its `score` is the minimum over all splits in integer millionths, with ties
    going to the earliest split. A phrase is dropped if a longer one contains it and has at least
    `absorbed_percent` of its count. `rank` orders by descending score, then descending `a`, then
    the phrase's bytes. `n` is the language's total word count.
    """
    candidates = counts.filter("n_words > 1").selectExpr(
        *_PHRASE_KEYS, "count AS a", "split(phrase, ' ') AS words"
    )
    scored = _get_min_split_scores(
        _drop_subsumed_phrases(candidates, absorbed_percent), counts
    )
    # Spark applies limits this large only after the shuffle, so take the top k per salted key first.
    n_buckets = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = "score DESC, a DESC, phrase"
    pruned = top_k_per_group(
        scored, ["lang", f"pmod(xxhash64(phrase), {n_buckets})"], order, top
    )
    return (
        top_k_per_group(pruned, ["lang"], order, top, "rank")
        .join(counts.filter("n_words = 0").selectExpr("lang", "count AS n"), "lang")
        .selectExpr(
            "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
        )
    )


def mine_collocations(
    docs: DataFrame, top: int = 2000, absorbed_percent: int = 80, **mining_options
) -> DataFrame:
    """Find frequent phrases in the documents and rank them with `rank_collocations`.

    See `find_frequent_phrases` for edge cases. Returns no rows if the input is empty or has no
    frequent phrases.
    """
    return rank_collocations(
        find_frequent_phrases(docs, **mining_options), top, absorbed_percent
    )
