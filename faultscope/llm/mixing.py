"""Temperature mixing of sources, realised as budgeted block permutations.

A source with token share p gets the weight p**a / sum(p**a). The exponent a is found by
bisection: either the mixture reaches a target entropy, or it is as even as it can be while no
source is repeated more than a limit. Each source then runs through permutations of its blocks
of documents until its token budget is used up. Every document appears at least once.
"""

from __future__ import annotations

import math
from typing import Callable, Optional, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultscope.llm.shared import broadcast_if_small, keep, ordered_hash, stratum, text_or_empty

TOKENS_PER_BLOCK, MOST_BLOCKS = 50_000, 4096
_STEPS = 60


def _bisect(fits: Callable[[float], bool]) -> float:
    """The smallest exponent in [0, 1] that ``fits``, which must hold from some point up to 1."""
    if fits(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(_STEPS):
        middle = (low + high) / 2
        low, high = (low, middle) if fits(middle) else (middle, high)
    return high


def temperature_weights(tokens: Sequence[int], max_repeats: Optional[float] = 2.0, target_entropy: Optional[float] = None) -> tuple[float, list[float]]:
    """The exponent and the normalised weight of each source.

    With ``target_entropy`` (nats) the mixture's entropy is brought down to it, or kept at the
    nearest reachable value; otherwise no source is used more than ``max_repeats`` times as often
    as the least used one. Sources without tokens weigh nothing.
    """
    total = sum(tokens)
    shares = [t / total if total else 0.0 for t in tokens]

    def weights(a: float) -> list[float]:
        raw = [p**a if p > 0 else 0.0 for p in shares]
        return [x / sum(raw) for x in raw] if any(raw) else raw

    def fits(a: float) -> bool:
        w = weights(a)
        if target_entropy is not None:
            return -sum(x * math.log(x) for x in w if x > 0) <= target_entropy
        rates = [x / p for x, p in zip(w, shares) if p > 0]
        return not rates or max(rates) <= max_repeats * min(rates) * (1 + 1e-12)

    exponent = _bisect(fits)
    return exponent, weights(exponent)


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, target_entropy: Optional[float] = None, seed: int = 11) -> DataFrame:
    """The rows of ``docs`` (``doc_id, source, text``), repeated so that sources meet their weights.

    Adds ``tokens, weight`` (of the source), ``epoch`` (the how-manieth use of the row, from 1)
    and ``place`` (of the row's block in that epoch's permutation). Every row appears once in each
    whole epoch of its source, and a last partial epoch takes whole rows until the budget is
    reached, so a source ends within one document (or a tie of equal ones) of its budget. Tokens are words between white space.
    NULL or blank texts have none: they appear once, as does everything if no text has words. A
    NULL source is a source of its own. Columns of the input with the added names are replaced.

    One row per source passes through the driver; sources are feeds, not sites or documents.
    """
    docs = docs.drop("tokens", "weight", "epoch", "place", "_stratum", "_key")
    key = ordered_hash(F.xxhash64(F.lit(seed), "doc_id"))
    words = F.size(F.split(F.trim(F.translate(text_or_empty(), "\t\n\x0b\x0c\r", "     ")), " +"))
    tokens = F.when(F.trim(F.translate(text_or_empty(), "\t\n\x0b\x0c\r", "     ")) == "", 0).otherwise(words).cast("long")
    narrow = keep(docs.select(stratum().alias("_stratum"), key.alias("_key"), tokens.alias("tokens")), "mixing-tokens")
    sources = narrow.groupBy("_stratum").agg(F.sum("tokens").alias("tokens")).collect()
    _, weights = temperature_weights([r.tokens for r in sources], max_repeats, target_entropy)
    all_tokens = max(1, sum(r.tokens for r in sources))
    least = min([w * all_tokens / r.tokens for w, r in zip(weights, sources) if r.tokens], default=1.0)
    rows = []
    for w, r in zip(weights, sources):
        uses = w * all_tokens / r.tokens / least if r.tokens else 1.0
        whole = int(uses + 1e-9)
        rows.append((r["_stratum"], w, min(MOST_BLOCKS, 1 + r.tokens // TOKENS_PER_BLOCK), whole, int(max(0.0, uses - whole) * r.tokens)))
    plan = docs.sparkSession.createDataFrame(rows, "_stratum string, weight double, _blocks long, _whole int, _budget long")

    block = F.pmod(F.col("_key"), F.col("_blocks")).alias("_block")
    totals = narrow.join(F.broadcast(plan), "_stratum").groupBy("_stratum", block, "weight", "_whole", "_budget").agg(F.sum("tokens").alias("_size"))
    epochs = totals.withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("_whole") + 1)))
    order = Window.partitionBy("_stratum", "epoch").orderBy(F.xxhash64(F.lit(seed), "epoch", "_block"), "_block")
    epochs = epochs.withColumns({"place": F.row_number().over(order), "_before": F.sum("_size").over(order) - F.col("_size")})
    epochs = keep(epochs.where("epoch <= _whole OR _before < _budget"), "mixing-blocks")

    # The block in which a partial epoch's budget ends gives only its first documents, by key.
    last = epochs.where("epoch > _whole AND _before + _size > _budget").select("_stratum", "_block", (F.col("_budget") - F.col("_before")).alias("_left"))
    inside = narrow.join(F.broadcast(plan.select("_stratum", "_blocks")), "_stratum").select("_stratum", block, "_key", "tokens").join(F.broadcast(last), ["_stratum", "_block"])
    running = F.sum("tokens").over(Window.partitionBy("_stratum", "_block").orderBy("_key"))
    cuts = inside.withColumn("_sum", running).where("_sum <= _left").groupBy("_stratum", "_block").agg(F.max("_key").alias("_cut"))
    partial = last.join(cuts, ["_stratum", "_block"], "left").select("_stratum", "_block", F.coalesce("_cut", F.lit(-1).cast("long")).alias("_cut"), (F.lit(True)).alias("_ends"))
    blocks = epochs.join(F.broadcast(partial), ["_stratum", "_block"], "left")
    cut = F.when((F.col("epoch") > F.col("_whole")) & F.col("_ends"), F.col("_cut"))
    blocks = broadcast_if_small(keep(blocks.select("_stratum", "_block", "weight", "epoch", "place", cut.alias("_cut")), "mixing-plan"), 64)

    dealt = docs.withColumns({"_stratum": stratum(), "_key": key, "tokens": tokens}).join(F.broadcast(plan.select("_stratum", "_blocks")), "_stratum")
    mixed = dealt.withColumn("_block", block).join(blocks, ["_stratum", "_block"]).where("_cut IS NULL OR _key <= _cut")
    return mixed.select(*docs.columns, "tokens", "weight", "epoch", "place")
