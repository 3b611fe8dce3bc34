"""Mixing sources to target weights: blocks of equal length shared out by highest quotients."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltcast.llm.storage import stored

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def apportion(votes: Sequence[float], seats: int) -> list[int]:
    """Seats by the Sainte-Laguë method: each goes to the highest ``votes / (2 * seats so far + 1)``.

    Rounding at a common divisor gives all but a few seats at once; the highest
    and lowest quotients settle the rest. Ties go to the earlier party. Without
    votes nobody gets a seat.
    """
    total = float(sum(votes))
    if total <= 0 or seats <= 0:
        return [0] * len(votes)
    won = [int(v * seats / total + 0.5) for v in votes]
    short = seats - sum(won)
    step = 1 if short > 0 else -1

    def quotient(i: int) -> tuple[float, int]:
        return (-votes[i] / (2 * won[i] + 1), i) if step > 0 else (votes[i] / (2 * won[i] - 1), -i)

    queue = [(quotient(i), i) for i, v in enumerate(votes) if v > 0 and (step > 0 or won[i])]
    heapq.heapify(queue)
    for _ in range(abs(short)):
        _, i = heapq.heappop(queue)
        won[i] += step
        if step > 0 or won[i]:
            heapq.heappush(queue, (quotient(i), i))
    return won


def _quotas(parties: pd.DataFrame) -> pd.DataFrame:
    parties = parties.sort_values("party").reset_index(drop=True)
    return parties.assign(blocks=apportion(parties["votes"].tolist(), int(parties["seats"].iloc[0])))


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeats: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has source and source_size. Sources in code-point order, null
    last, take the weights in turn and share ``total_share`` of all words by
    weight. No source gives more than ``max_repeats`` times its size; what it
    cannot give is shared again among the others. With sources sorted by how
    soon they run out, that is a common level per unit of weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int"))
    full = F.col("source_size") * float(max_repeats)
    ranked = sizes.withColumn("weight", weight).withColumn("full", full)
    everything = Window.partitionBy()
    soonest = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    given_before = F.sum("full").over(soonest.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("full")
    weight_left = F.sum("weight").over(soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    wanted = F.sum("source_size").over(everything) * float(total_share)
    levels = ranked.withColumn("level", (wanted - given_before) / weight_left)
    return levels.withColumn("target", F.least("full", F.max("level").over(everything) * F.col("weight"))).select("source", "source_size", "target")


def _piece(low: Column, high: Column) -> Column:
    """The words of a document that lie between two places of its shard."""
    first = F.greatest(low, F.col("begin"))
    return F.struct((first - F.col("begin")).alias("first_word"), F.greatest(F.least(high, F.col("end")) - first, F.lit(0)).alias("words"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    max_repeats: int = 2,
    block_words: int = 50,
    shard_docs: int = 20_000,
    seed: int = 7,
) -> DataFrame:
    """How many words of each document go into a mix with the given source weights.

    Documents are dealt into shards of about ``shard_docs`` by a seeded hash,
    so a large source has many. Each source's target (``source_targets``)
    becomes a whole number of blocks of ``block_words``, and each shard's share
    of them a quota, both by ``apportion``. Within a shard the documents lie
    end to end in a seeded order; the quota takes whole rounds and then a
    stretch of blocks from a seeded start. Blocks may cut a document. A source
    that the mix uses up gives ``max_repeats`` times all its words; no document
    gives more, and the same input and seed give the same mix.

    Only one row per source is ever gathered in one task, and one per shard of
    a source. A null text has no words; a null source is a source of its own. An
    empty table gives an empty result. Rows that repeat a doc_id count as
    documents of their own. Other columns are ignored.

    Returns doc_id, size, source_size, target, taken; pieces, the runs of words
    (first_word, words) that make up ``taken``; and text_hash, which tells rows
    with the same doc_id apart.
    """
    sized = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("text_hash"), F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")), "sizes")
    n_shards = -(-sized.count() // shard_docs) or 1
    sized = sized.withColumn("party", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(n_shards)))

    shards = sized.groupBy("source", "party").agg(F.sum("size").alias("shard_size"))
    targets = source_targets(shards.groupBy("source").agg(F.sum("shard_size").alias("source_size")), weights, total_share, max_repeats)
    parties = targets.withColumns({
        "party": F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).cast("long"),
        "votes": F.col("target"),
        "seats": F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long"),
    })
    kinds = "source string, source_size long, target double, party long, votes double, seats long, blocks long"
    by_source = parties.groupBy().applyInPandas(_quotas, kinds).select("source", "source_size", "target", F.col("blocks").alias("seats"))
    same_source = shards["source"].eqNullSafe(by_source["source"])
    by_shard = shards.join(by_source, same_source).select(
        shards["source"], "source_size", "target", "party", F.col("shard_size").cast("double").alias("votes"), "seats"
    ).groupBy("source").applyInPandas(_quotas, kinds)

    start = F.pmod(F.xxhash64(F.lit(seed), F.lit("start"), by_shard["party"]), F.greatest(F.floor(F.col("votes") / block_words), F.lit(1))) * block_words
    most, used_up = F.col("votes").cast("long") * max_repeats, F.col("target") >= F.col("source_size") * float(max_repeats)
    quotas = by_shard.select(
        "source", "party", "source_size", "target", F.col("votes").cast("long").alias("shard_size"), start.alias("start"),
        F.when(used_up, most).otherwise(F.least(F.col("blocks") * block_words, most)).alias("words"),
    )
    placed = sized.withColumn(
        "end", F.sum("size").over(Window.partitionBy("source", "party").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size", "text_hash").rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("begin", F.col("end") - F.col("size"))
    rounds, rest = F.floor(F.expr("words / greatest(shard_size, 1)")), F.expr("words % greatest(shard_size, 1)")
    stop = F.col("start") + rest
    whole = F.array_repeat(F.struct(F.lit(0).cast("long").alias("first_word"), F.col("size").alias("words")), rounds.cast("int"))
    pieces = F.concat(whole, F.array(_piece(F.col("start"), stop), _piece(F.lit(0), stop - F.col("shard_size"))))
    return placed.join(
        quotas, placed["source"].eqNullSafe(quotas["source"]) & (placed["party"] == quotas["party"])
    ).withColumn("pieces", F.filter(pieces, lambda p: p["words"] > 0)).select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["words"]).alias("taken"),
        "pieces", "text_hash",
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row of ``docs`` for every piece that ``mix_sources`` takes, its text cut to the piece.

    A text taken whole stays as it is; a cut one has its words joined by one
    space. Documents of which nothing is taken are left out. Rows that repeat
    both the doc_id and the text all give the same pieces.
    """
    mix = mix_sources(docs, **options).groupBy("doc_id", "text_hash", "size").agg(F.min("pieces").alias("pieces"))
    taken = mix.select(F.col("doc_id").alias("__doc_id"), F.col("text_hash").alias("__taken_hash"), F.col("size").alias("__size"), F.explode("pieces").alias("__piece"))
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.col("__piece.first_word").cast("int") + 1, F.col("__piece.words").cast("int")), " ")
    whole = F.col("__piece.words") == F.col("__size")
    same = F.col("doc_id").eqNullSafe(F.col("__doc_id")) & (F.col("__text_hash") == F.col("__taken_hash"))
    return docs.withColumn("__text_hash", F.xxhash64("text")).join(taken, same).withColumn("text", F.when(whole, F.col("text")).otherwise(cut)).select(docs.columns)
