"""Entity resolution: find customer records that likely belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankmart.operators.graph import connected_components
from bankmart.operators.joins import join_dimensions
from bankmart.operators.similarity import find_near_duplicates
from bankmart.runtime import checkpoint


def find_similar_customers(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Fuzzy-match names of customers with the same birth date, ignoring case and extra spaces."""
    normalized_name = F.regexp_replace(F.trim(F.lower("full_name")), " +", " ")
    candidates = customers.select("customer_id", "birth_date", normalized_name).toDF(
        "id", "block", "text"
    )
    pairs = find_near_duplicates(candidates.dropna().filter("text != ''"), max_edits)
    return pairs.toDF("customer_id", "other_customer_id", "birth_date", "edit_distance")


def cluster_identities(customers: DataFrame) -> DataFrame:
    """Cluster customers that are transitively linked by a shared email address or phone number.

    Placeholder values are ignored: an email must contain ``@``, and a phone a non-zero digit.
    """
    email = F.trim(F.lower("email"))
    phone = F.regexp_replace("phone", "[^0-9]", "")
    match_keys = F.array(
        F.when(email.contains("@"), email), F.when(phone.rlike("[1-9]"), phone)
    )
    contacts = checkpoint(
        customers.select("customer_id", match_keys).toDF("member", "links")
    )
    edges = contacts.select("member", F.explode("links").alias("link")).dropna()

    components = connected_components(edges)
    clusters = components.groupBy("component").agg(
        F.min("member").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    memberships = join_dimensions(components, {"component": clusters}, "inner")
    return contacts.join(memberships, "member", "left").select(
        F.col("member").alias("customer_id"),
        F.coalesce("cluster_id", "member").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
