"""Scores of accounts by the attention they get from accounts that get attention.

An account passes 85% of its score on to the accounts it links to, in proportion to its
links; what is left, and the score of accounts that link to nobody, goes to all alike.
That common share only scales the result, so scores are counted in its units: every
account starts with one, and what it passes on arrives round by round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordmouth.session import work_dir

PASSED_ON = 0.85


def link_scores(links: DataFrame, tolerance: float = 1e-4, max_rounds: int = 200) -> DataFrame:
    """(account, score) of every account in ``links`` (source, target, n); scores sum to 1.

    A score is off by at most ``tolerance`` of itself.  Each round's arrivals are
    compared with those before: if all shrink by nearly the same factor, the rounds
    to come are a geometric series, whose sum lies between those of the smallest and
    the largest factor.  So a well-mixed graph needs few rounds.
    """
    work_dir(links.sparkSession)
    given = links.groupBy("source").agg(F.sum("n").alias("given"))
    shares = (links.join(given, "source").select("source", "target", (PASSED_ON * F.col("n") / F.col("given")).alias("share"))
              .checkpoint())
    accounts = shares.select(F.explode(F.array("source", "target")).alias("account")).distinct()
    state = accounts.select("account", F.lit(1.0).alias("total"), F.lit(1.0).alias("arrived")).checkpoint()
    for _ in range(max_rounds):
        passed = (shares.join(state.where("arrived > 0").select(F.col("account").alias("source"), "arrived"), "source")
                  .groupBy(F.col("target").alias("account")).agg(F.sum(F.col("share") * F.col("arrived")).alias("new")))
        state = (state.join(passed, "account", "left").fillna(0.0, ["new"])
                 .select("account", (F.col("total") + F.col("new")).alias("total"), F.col("new").alias("arrived"),
                         F.when(F.col("arrived") > 0, F.col("new") / F.col("arrived"))
                         .when(F.col("new") > 0, float("inf")).alias("factor")).checkpoint())
        seen = state.agg(F.min("factor").alias("low"), F.max("factor").alias("high"), F.max("arrived").alias("most"),
                         F.max(F.col("arrived") / F.col("total")).alias("part")).first()
        state = state.drop("factor")
        # What is to come adds at most ``most`` times an account's total.
        if not seen["most"] or seen["most"] <= tolerance:
            break
        if seen["high"] < 1:
            low, high = (q / (1 - q) for q in (seen["low"], seen["high"]))
            if (high - low) / 2 * seen["part"] <= tolerance:
                state = state.withColumn("total", F.col("total") + F.col("arrived") * (low + high) / 2)
                break
    else:
        raise RuntimeError(f"scores still change after {max_rounds} rounds")
    whole = state.agg(F.sum("total")).first()[0]
    return state.select("account", (F.col("total") / F.lit(whole)).alias("score"))
