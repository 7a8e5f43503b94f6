"""Fund recommendations for each investor, based on purchases by customers of the same fund houses.

This is a mixture model. With probability `loyalty`, an investor picks from one of their existing fund houses, weighted
by the number of funds they hold there, and otherwise from the whole market. In both cases funds are weighted by buyer
count. Within a house the score increases with buyer count, so an investor's top k are among the top k unheld funds in
each of their houses' rankings and the market ranking. Only those candidates are scored, and the result is still exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    ln,
    sequence,
    try_divide,
    when,
)

from fundlake.analytics.terms import is_purchase
from fundlake.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    join_group_summary,
)
from fundlake.operators.ordered import with_group_row_number
from fundlake.operators.selection import first_k_per_key, union_all
from fundlake.scratch import materialize

_HOLDING_KEYS = ["investor_id", "amfi_code"]
_POPULARITY_LIST_KEYS = ["is_market", "fund_house"]
_LOYALTY_GRID = [step / 20 for step in range(20)]
PAGE_PLACES = 10_000


def split_first_purchases(
    transactions: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split investor-fund pairs by first purchase date into history (before `cutoff`) and holdout (on or after it)."""
    first_purchase_date = F.min("transaction_date").alias("since")
    holdings = materialize(
        transactions.filter(is_purchase())
        .groupBy(*_HOLDING_KEYS, "fund_house")
        .agg(first_purchase_date)
    )
    return holdings.filter(col("since") < cutoff), holdings.filter(
        col("since") >= cutoff
    )


def house_affinities(history: DataFrame) -> DataFrame:
    """Count each investor's funds per house (`held`) and overall (`held_in_all`), with the house's `market_share`."""
    holding_counts = materialize(
        history.groupBy("investor_id", "fund_house").agg(count("*").alias("held"))
    )
    market_share = F.sum("held") / holding_counts.agg(F.sum("held")).scalar()
    house_shares = broadcast_if_small(
        holding_counts.groupBy("fund_house").agg(market_share.alias("market_share"))
    )
    investor_totals = holding_counts.groupBy("investor_id").agg(
        F.sum("held").alias("held_in_all")
    )
    return materialize(
        join_null_safe(
            join_group_summary(holding_counts, investor_totals, ["investor_id"]),
            house_shares,
            ["fund_house"],
        )
    )


def _rank_funds_by_popularity(history: DataFrame) -> DataFrame:
    """Compute each fund's `popularity` and its rank (`place`), both within its fund house and market-wide."""
    popularity = count("*") / history.agg(count("*")).scalar()
    fund_popularity = (
        history.groupBy("amfi_code", "fund_house")
        .agg(popularity.alias("popularity"))
        .withColumn("is_market", explode(lit([False, True])))
        .withColumn("fund_house", when(~col("is_market"), col("fund_house")))
    )
    return broadcast_if_small(
        with_group_row_number(
            fund_popularity,
            _POPULARITY_LIST_KEYS,
            [desc("popularity"), "amfi_code"],
            "place",
        )
    )


def _explode_ranks(df: DataFrame, max_rank: Column) -> DataFrame:
    """Explode to one row per rank (`place`) from 1 to `max_rank`.

    Ranks are repartitioned in pages to avoid skew from accounts that hold nearly every fund.
    """
    pages = df.withColumn(
        "place", explode(sequence(lit(1), max_rank, lit(PAGE_PLACES)))
    )
    page_ranks = sequence("place", least(col("place") + (PAGE_PLACES - 1), max_rank))
    return pages.repartition("investor_id", "place").withColumn(
        "place", explode(page_ranks)
    )


@dataclass(frozen=True)
class LoyaltyModel:
    """Mixture model where `loyalty` is the probability that an investor picks from a fund house they already use."""

    loyalty: float

    @classmethod
    def fit(cls, affinities: DataFrame) -> LoyaltyModel:
        """Grid search for the loyalty that maximizes the leave-one-out likelihood of investors' holdings."""
        lift = (col("held") - 1) / (col("held_in_all") - 1) / col("market_share")
        log_likelihood_exprs = [
            F.sum(col("held") * ln(col("lift") * loyalty + (1 - loyalty)))
            for loyalty in _LOYALTY_GRID
        ]
        log_likelihoods = (
            affinities.filter(col("held_in_all") > 1)
            .withColumn("lift", lift)
            .agg(*log_likelihood_exprs)
            .first()
        )
        return cls(
            max(zip(_LOYALTY_GRID, log_likelihoods), key=lambda pair: pair[1] or 0.0)[0]
        )

    def candidates(
        self, history: DataFrame, affinities: DataFrame, k: int
    ) -> DataFrame:
        """Return unheld candidate funds per investor with `score` and `popularity`, including the top `k` by either."""
        lift = col("held") / col("held_in_all") / col("market_share")
        house_counts = affinities.withColumns({"is_market": lit(False), "lift": lift})
        market_counts = affinities.groupBy("investor_id").agg(
            F.sum("held").alias("held"), lit(True).alias("is_market")
        )
        candidate_ranks = _explode_ranks(
            union_all([house_counts, market_counts]), col("held") + k
        )
        weight = self.loyalty * coalesce("lift", lit(0.0)) + (1 - self.loyalty)
        candidate_funds = join_null_safe(
            candidate_ranks,
            _rank_funds_by_popularity(history),
            [*_POPULARITY_LIST_KEYS, "place"],
        )
        return (
            union_all(
                [
                    candidate_funds.withColumn("score", weight * col("popularity")),
                    history,
                ]
            )
            .groupBy(*_HOLDING_KEYS)
            .agg(
                F.max("score").alias("score"),
                F.max("popularity").alias("popularity"),
                F.max("since").alias("since"),
            )
            .filter(col("since").isNull())
            .drop("since")
        )


def select_top_k_candidates(candidates: DataFrame, rank_by: str, k: int) -> DataFrame:
    """Return each investor's top `k` candidates by `score` or `popularity`, breaking ties by lowest `amfi_code`."""
    top_k = first_k_per_key(
        candidates, ["investor_id"], [desc(rank_by), "amfi_code"], k, "suggestion_rank"
    )
    return top_k.select("investor_id", "suggestion_rank", "amfi_code", rank_by)


def hit_rates(
    history: DataFrame, holdout: DataFrame, **recommendations: DataFrame
) -> dict[str, float | None]:
    """Compute each method's hit rate: the share of holdout investors who bought a fund it recommended to them.

    Cold-start investors and funds, which are absent from `history`, are excluded.
    """
    eligible = holdout
    for key in _HOLDING_KEYS:
        eligible = join_group_summary(
            eligible, history.select(key).distinct(), [key], "left_semi"
        )
    for method, recommended in recommendations.items():
        eligible = eligible.join(
            recommended.select(*_HOLDING_KEYS, lit(1).alias(method)),
            _HOLDING_KEYS,
            "left",
        )
    investor_hits = eligible.groupBy("investor_id").agg(
        *[F.max(method).alias(method) for method in recommendations]
    )
    rates = [
        try_divide(count(method), count("*")).alias(f"{method}_hit_rate")
        for method in recommendations
    ]
    return investor_hits.agg(count("*").alias("investors"), *rates).first().asDict()
