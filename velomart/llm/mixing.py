"""Sampling documents so that sources, languages and topics reach target shares of the tokens.

Iterative proportional fitting rakes the token counts: it scales sources, then
languages, then topics to their targets, again and again, until all three hold.
A document's weight is the product of the three factors it ends up with, and its
chance to be sampled is proportional to that weight.

Languages, and the topics learned from the texts, are short lists.  Sources may
be many: their token counts stay in a table with one row per source, and each
round of fitting is one aggregation over it that returns a total per language
and topic.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.llm import topics
from velomart.llm.storage import ROW, number_rows, store

#: Wanted token shares; what is not named counts as "other" with the share that is left.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.13}
#: Sources and topics are to have their share of the tokens raised to this power, which moves weight from large to small ones.
FLATTENING = 0.7


class Mix(NamedTuple):
    """What decides a document's chance: a factor per source, language and topic, and the overall scale."""
    sources: DataFrame
    languages: dict[str, float]
    topics: dict[str, float]
    scale: float


def _listed(value: Column, shares: Mapping[str, float]) -> Column:
    return F.when(value.isin(*shares), value).otherwise(F.lit("other"))


def _factor(value: Column, factors: Mapping[str, float]) -> Column:
    return F.coalesce(*(F.when(value == name, F.lit(factor)) for name, factor in factors.items()), F.lit(0.0))


def describe(documents: DataFrame, ranks_file: str, *keys: str) -> DataFrame:
    """Stored per document: `keys`, doc_id, source, language, topic, tokens and seed; a null source is the empty one.

    A document without text counts as one token, so that it can be drawn too.
    `seed` decides the draw; it comes from the doc_id, or from the text where there is none.
    """
    used = store(documents.select(*keys, "doc_id", F.coalesce("source", F.lit("")).alias("source"), _listed(F.col("lang"), LANGUAGE_SHARES).alias("language"),
                                  F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id")).alias("seed"),
                                  topics.token_use(F.col("text"), ranks_file).alias("used")).select("*", "used.*").drop("used"), "token-use")
    return store(topics.assign_topics(used).withColumn("tokens", F.greatest("tokens", F.lit(1)).cast("double")), "described")


def flattened_shares(described: DataFrame, power: float = FLATTENING) -> dict[str, float]:
    """Target share of each topic: its share of the tokens raised to `power`."""
    held = {row["topic"]: row["tokens"] ** power for row in described.groupBy("topic").agg(F.sum("tokens").alias("tokens")).collect()}
    return {topic: amount / sum(held.values()) for topic, amount in held.items()}


def rake(described: DataFrame, topic_shares: Mapping[str, float], sample_share: float = 0.7, source_power: float = FLATTENING,
         tolerance: float = 1e-4, most_rounds: int = 100) -> Mix:
    """Fit the factors and the scale at which `sample_share` of all tokens are expected to be sampled.

    A source's target is its share of the tokens raised to `source_power`.  Topics
    that `topic_shares` leaves out are called "other".  Targets of languages and
    topics without any token are spread over the others.  A document is sampled
    once at most; what a small group cannot give is taken from the rest.  Targets
    that contradict each other never settle; after `most_rounds` the last factors
    are used, with a warning.
    """
    cells = [(language, topic) for language in (*LANGUAGE_SHARES, "other") for topic in (*topic_shares, "other")]
    amounts = [f"amount{n}" for n in range(len(cells))]
    sources = store(described.groupBy("source").agg(*(
        F.sum(F.when((F.col("language") == language) & (F.col("topic") == topic), F.col("tokens")).otherwise(0.0)).alias(amount)
        for amount, (language, topic) in zip(amounts, cells)), F.pow(F.sum("tokens"), F.lit(source_power)).alias("target")), "source-tokens")
    totals = sources.agg(F.sum("target").alias("target"), *(F.sum(amount).alias(amount) for amount in amounts)).first()
    if totals["target"] is None:
        return Mix(sources.select("source", F.lit(0.0).alias("factor")), {}, {}, 0.0)

    def targets(shares: Mapping[str, float], axis: int) -> dict[str, float]:
        held = {cell[axis] for cell, amount in zip(cells, amounts) if totals[amount]}
        wanted = {name: share for name, share in {**shares, "other": 1 - sum(shares.values())}.items() if name in held}
        return {name: share / sum(wanted.values()) for name, share in wanted.items()}

    language_targets, topic_targets = targets(LANGUAGE_SHARES, 0), targets(topic_shares, 1)
    languages, topics = dict.fromkeys(language_targets, 1.0), dict.fromkeys(topic_targets, 1.0)
    weight = lambda cell: languages.get(cell[0], 0.0) * topics.get(cell[1], 0.0)

    def source_factor() -> Column:
        fitted = sum((F.col(amount) * weight(cell) for amount, cell in zip(amounts, cells)), F.lit(0.0))
        return F.when(fitted > 0, F.col("target") / totals["target"] / fitted).otherwise(0.0)

    change, rounds = 1.0, 0
    while change > tolerance and rounds < most_rounds:
        raked = sources.withColumn("factor", source_factor()).agg(*(F.sum(F.col("factor") * F.col(a)).alias(a) for a in amounts)).first()
        before, rounds = (*languages.values(), *topics.values()), rounds + 1
        for axis, factors, wanted in ((0, languages, language_targets), (1, topics, topic_targets)):
            for name in factors:
                other = topics if axis == 0 else languages
                held = sum(raked[a] * other.get(cell[1 - axis], 0.0) for a, cell in zip(amounts, cells) if cell[axis] == name)
                factors[name] = wanted[name] / held if held else 0.0
        change = max(abs(new - old) / old if old else new for old, new in zip(before, (*languages.values(), *topics.values())))

    if change > tolerance:
        warnings.warn(f"the target shares contradict each other: still changing by {change:.1e} after {rounds} rounds", stacklevel=2)
    fitted = store(sources.withColumn("factor", source_factor()), "source-factors")
    wanted = sample_share * sum(totals[amount] for amount in amounts)
    scale = last = wanted
    while True:  # groups that are used up leave their lack to the others
        full = lambda cell: F.col("factor") * (weight(cell) * scale) >= 1
        used, open_share = fitted.agg(
            F.sum(sum((F.when(full(cell), F.col(a)).otherwise(0.0) for a, cell in zip(amounts, cells)), F.lit(0.0))),
            F.sum(sum((F.when(full(cell), 0.0).otherwise(F.col(a) * F.col("factor") * weight(cell)) for a, cell in zip(amounts, cells)), F.lit(0.0)))).first()
        scale = (wanted - used) / open_share if open_share and used < wanted else last
        if scale <= last * (1 + 1e-9):
            return Mix(fitted.select("source", "factor"), languages, topics, scale)
        last = scale


def sampling(described: DataFrame, mix: Mix, seed: int = 7) -> DataFrame:
    """`described` with each document's chance and whether it is sampled.

    The draw depends on the document and `seed` alone, so repeated runs and
    repeated tasks choose the same documents, and rows that repeat a doc_id are
    all sampled or all left out.
    """
    chance = F.least(F.lit(1.0), F.col("factor") * _factor(F.col("language"), mix.languages) * _factor(F.col("topic"), mix.topics) * mix.scale)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "seed"), 11) / F.lit(2.0 ** 53)
    return (described.join(mix.sources, "source").withColumn("chance", chance).withColumn("sampled", draw < F.col("chance"))
            .drop("factor"))


def mix_documents(documents: DataFrame, ranks_file: str, *keys: str) -> DataFrame:
    """One row per document: `keys`, doc_id, source, language, topic, tokens, chance and sampled."""
    described = describe(documents, ranks_file, *keys)
    return (sampling(described, rake(described, flattened_shares(described)))
            .select(*keys, "doc_id", "source", "language", "topic", "tokens", "chance", "sampled"))


def sample_documents(documents: DataFrame, ranks_file: str) -> DataFrame:
    """The sampled documents, with their columns as they were."""
    numbered = number_rows(documents)
    left_out = mix_documents(numbered, ranks_file, ROW).where(~F.col("sampled")).select(ROW)
    return numbered.join(store(left_out, "not-sampled"), ROW, "left_anti").select(*documents.columns)
