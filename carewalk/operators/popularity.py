"""The most-referred providers and their induced subgraph."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from carewalk.operators.ordering import top_k_rows
from carewalk.operators.skew import broadcast_if_small
from carewalk.scratch import materialize


def in_degrees(referrals: DataFrame) -> DataFrame:
    """Count the referral rows for each non-null `user_id` as `num_followers`."""
    valid_referrals = referrals.filter("user_id IS NOT NULL")
    return valid_referrals.groupBy("user_id").agg(count("*").alias("num_followers"))


def most_referred(degrees: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` ids from `in_degrees` output with their `place`, breaking ties by id."""
    top_providers = top_k_rows(degrees, [desc("num_followers"), "user_id"], top_n)
    return top_providers.select("place", "user_id", "num_followers")


@dataclass(frozen=True)
class PopularSet:
    """The most-referred providers, materialized once for reuse across joins."""

    members: DataFrame
    size: int

    @classmethod
    def of(cls, referrals: DataFrame, top_n: int) -> "PopularSet":
        """Build the set of the `top_n` most-referred providers, or all if there are fewer."""
        table = materialize(most_referred(in_degrees(referrals), top_n))
        return cls(table.rows, table.count)

    def keep(self, df: DataFrame, *id_cols: str) -> DataFrame:
        """Filter to rows where all `id_cols` are members of the set, preserving duplicates."""
        filtered_df = df
        for id_col in id_cols:
            member_ids = broadcast_if_small(
                self.members.select(col("user_id").alias(id_col)), self.size
            )
            filtered_df = filtered_df.join(member_ids, id_col, "left_semi")
        return filtered_df.select(*df.columns)

    def place_of(self, df: DataFrame, id_col: str, position_col: str) -> DataFrame:
        """Filter to rows where `id_col` is a member, adding its rank position as `position_col`."""
        positions = self.members.select("user_id", "place").toDF(id_col, position_col)
        return df.join(broadcast_if_small(positions, self.size), id_col)
