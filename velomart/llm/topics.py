"""Topics learned from the texts, by the tokens that documents of one language use more or less than others.

Tokens are dealt into a fixed number of groups, and a document is described by
the share of its tokens in each.  From that the average of its language is
taken, so that topics don't merely repeat the languages.  The directions in
which documents then differ most are the principal components over all of them,
and each direction has two ends: a document belongs to the end that it lies
furthest towards.

The components come from sums over all documents that tasks add up; their size
depends on the number of groups alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from velomart.llm.tokens import encode_text, load_encoding

#: Groups that tokens are dealt into.
GROUPS = 64
#: Directions that are told apart; there are twice as many topics.
DIRECTIONS = 3


def group_shares(tokens: np.ndarray) -> np.ndarray:
    """Square roots of the share of tokens in each group, which keeps frequent tokens from drowning the rest."""
    groups = tokens.astype(np.uint64) * 2654435761 % 2 ** 32 * GROUPS >> 32
    return np.sqrt(np.bincount(groups.astype(np.int64), minlength=GROUPS) / max(len(tokens), 1))


def token_use(text: Column, ranks_file: str) -> Column:
    """Struct of `tokens`, how many a text has, and `shares`, how they are spread over the groups; null counts as empty."""
    @pandas_udf("tokens long, shares array<float>")
    def of(texts: pd.Series) -> pd.DataFrame:
        encoding, lengths = load_encoding(ranks_file)
        encoded = (encode_text(text or "", encoding, lengths) for text in texts)
        return pd.DataFrame([(len(tokens), group_shares(tokens).astype(np.float32)) for tokens in encoded], columns=["tokens", "shares"])

    return of(text)


def assign_topics(used: DataFrame) -> DataFrame:
    """`used` with a `topic` in place of its `shares`; it is a stored table with language, tokens and shares.

    Topics are named by their direction and end, such as "1+".  Documents without
    tokens, and those that differ from their language's average in no direction,
    belong to "1+".
    """
    averages = {row["language"]: row["average"] for row in used.groupBy("language").agg(
        F.array(*(F.sum(F.col("shares")[n] * F.col("tokens")) / F.greatest(F.sum("tokens"), F.lit(1)) for n in range(GROUPS))).alias("average")).collect()}
    if used.limit(2).count() < 2:
        return used.withColumn("topic", F.lit("1+")).drop("shares")
    average = F.coalesce(*(F.when(F.col("language") == name, F.array(*map(F.lit, values))) for name, values in averages.items()))
    # Weighted by tokens, as the shares of short texts are mostly chance.
    differences = F.zip_with("shares", average, lambda share, usual: (share - usual) * F.sqrt("tokens"))
    compared = used.withColumn("difference", array_to_vector(differences))
    placed = PCA(k=DIRECTIONS, inputCol="difference", outputCol="place").fit(compared).transform(compared).withColumn("place", vector_to_array("place"))
    ends = F.concat("place", F.transform("place", lambda distance: -distance))
    names = F.array(*(F.lit(f"{n + 1}{end}") for end in "+-" for n in range(DIRECTIONS)))
    return (placed.withColumn("ends", ends).withColumn("topic", F.element_at(names, F.array_position("ends", F.array_max("ends")).cast("int")))
            .drop("shares", "difference", "place", "ends"))
