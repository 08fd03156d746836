"""Machine learning queries on the referral graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, split

from carewalk.models.communities import find_communities
from carewalk.models.embeddings import embed_providers
from carewalk.models.outliers import score_against_peers
from carewalk.models.segments import segment_providers
from carewalk.operators import directory, flows
from carewalk.plans import learning
from carewalk.scratch import new_folder
from carewalk.sources.tables import read_table, read_tables

NUM_SEGMENTS = 8
EMBEDDING_DIM = 32


def referral_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities (local care networks) of providers who mostly refer to each other."""
    return find_communities(read_table(spark, data_dir, "referrals")).named()


def network_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each care network's referral leakage rate and its out-of-network recipients."""
    referrals = read_table(spark, data_dir, "referrals")
    return flows.compute_leakage(
        referrals, find_communities(referrals).named().drop("community_size")
    )


def predict_provider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's directory type and the type predicted from its referral partners."""
    inputs = read_tables(spark, data_dir, "referrals", "providers", "taxonomy")
    out_dir = new_folder(spark, "types")
    return learning.predict_types(
        *inputs, f"{out_dir}/predictions", f"{out_dir}/scorecard.json"
    )


def recommend_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new destinations per referrer and evaluate them on the next year's lines."""
    referrals, lines = read_tables(spark, data_dir, "referrals", "referral_lines")
    fields = split("line", ",")
    holdout = lines.select(
        get(fields, 0).alias("user_id"), get(fields, 1).alias("follower_id")
    )
    out_dir = new_folder(spark, "recommendations")
    return learning.recommend(
        referrals, holdout, f"{out_dir}/suggestions", f"{out_dir}/scorecard.json"
    )


def provider_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster providers by sent and received volume into eight segments, least active first."""
    return segment_providers(read_table(spark, data_dir, "referrals"), NUM_SEGMENTS)


def provider_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed providers as 32-dimensional unit vectors, with referral partners close together."""
    return embed_providers(read_table(spark, data_dir, "referrals"), EMBEDDING_DIM)


def unusual_referral_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each provider's referral outlier score against its peers and the reason for review."""
    referrals, *lookup_tables = read_tables(
        spark, data_dir, "referrals", "providers", "taxonomy"
    )
    specialties = directory.provider_specialties(
        *lookup_tables, "provider_type", "classification"
    )
    return score_against_peers(referrals, specialties)
