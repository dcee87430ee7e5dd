"""Product recommendations for customers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.operators.joins import join_dimensions
from bankmart.operators.ordering import add_running_aggregates, add_row_numbers
from bankmart.runtime import checkpoint, store

# Pseudo-count that smooths a group's holdings towards the overall product distribution.
PRIOR_HOLDINGS = 20


def _customer_features() -> dict[str, Column]:
    return {
        "segment": F.col("segment"),
        "age": F.floor(F.col("age") / 10),
        "salary": F.col("salary_segment"),
    }


def recommend_products(
    holdings_df: DataFrame, customers_df: DataFrame, top_n: int = 3
) -> DataFrame:
    """For each customer with holdings, rank the ``top_n`` products held only by other customers.

    ``holdings_df`` has one row per ``customer_id`` and ``product_name``. The model is naive Bayes:
    a product's overall share is multiplied by its lift for each of the customer's features. Scores
    are computed once per feature profile rather than once per customer.
    """
    features = [
        F.concat_ws("=", F.lit(name), value)
        for name, value in _customer_features().items()
    ]
    profiles_df = customers_df.select("customer_id", F.array(features).alias("profile"))
    stored_holdings = store(
        holdings_df.select("customer_id", "product_name").join(
            profiles_df, "customer_id"
        )
    )
    # Rank enough candidates to leave top_n after excluding products the customer already holds.
    num_candidates = (F.count("*") + top_n).alias("depth")
    holders_df = store(
        stored_holdings.rows.groupBy("customer_id", "profile").agg(num_candidates)
    ).rows
    join_key = F.struct("profile", "place").alias("slot")
    ranked_df = _rank_products_by_profile(
        stored_holdings.rows, stored_holdings.count, holders_df
    ).select(join_key, "product_name")
    candidate_keys_df = holders_df.withColumn("place", _explode_ranks("depth")).select(
        "customer_id", join_key
    )
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("slot.place"))
    return (
        join_dimensions(candidate_keys_df, {"slot": ranked_df}, "inner")
        .join(stored_holdings.rows, ["customer_id", "product_name"], "anti")
        .select("customer_id", rank.alias("suggestion_rank"), "product_name")
        .filter(F.col("suggestion_rank") <= top_n)
    )


def _explode_ranks(max_rank_col: str) -> Column:
    return F.explode(F.sequence(F.lit(1), max_rank_col))


def _rank_products_by_profile(
    holdings_df: DataFrame, total_holdings: int, holders_df: DataFrame
) -> DataFrame:
    """Rank products per ``profile`` as ``place``, up to the maximum ``depth`` of its customers.

    A feature only lifts products it co-occurs with; the rest keep their overall order. It is
    therefore enough to score the observed pairs and pad with the overall popularity ranking.
    """
    counts_df = checkpoint(holdings_df.groupBy("profile", "product_name").count())
    share = (F.sum("count") / total_holdings).alias("share")
    popularity_df = add_row_numbers(
        counts_df.groupBy("product_name").agg(share),
        [F.desc("share"), "product_name"],
        "place",
    )
    lifts_df = (
        counts_df.withColumn("trait", F.explode("profile"))
        .groupBy("trait", "product_name")
        .agg(F.sum("count").alias("count"))
        .join(popularity_df, "product_name")
        .withColumn("lift", F.log1p(F.col("count") / (PRIOR_HOLDINGS * F.col("share"))))
    )
    profiles_df = holders_df.groupBy("profile").agg(F.max("depth").alias("depth"))
    profile_lifts_df = profiles_df.withColumn("trait", F.explode("profile")).join(
        lifts_df, "trait"
    )
    fallback_df = profiles_df.withColumn("place", _explode_ranks("depth")).join(
        popularity_df, "place"
    )
    score = F.round(F.log("share") + F.zeroifnull(F.sum("lift")), 9)
    scored_df = (
        profile_lifts_df.unionByName(fallback_df, allowMissingColumns=True)
        .groupBy("profile", "depth", "product_name", "share")
        .agg(score.alias("score"))
    )
    order_by = [F.desc("score"), "product_name"]
    return (
        add_running_aggregates(
            scored_df, ["profile"], order_by, totals={"better": F.lit(1)}
        )
        .filter("better < depth")
        .withColumn("place", F.col("better") + 1)
    )


def backtest(accounts_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Recommend with each customer's latest product held out, flagging matches as ``is_hit``.

    Nothing is held out for customers with only one product.
    """
    customer_window = Window.partitionBy("customer_id")
    max_account_id = F.max("account_id").over(customer_window)
    min_account_id = F.min("account_id").over(customer_window)
    holdings_df = checkpoint(
        accounts_df.dropna(subset=["customer_id", "product_name"])
        .groupBy("customer_id", "product_name")
        .agg(F.max("account_id").alias("account_id"))
        .withColumn(
            "is_hit",
            (F.col("account_id") == max_account_id) & (max_account_id > min_account_id),
        )
        .drop("account_id")
    )
    recommendations_df = recommend_products(
        holdings_df.filter("NOT is_hit"), customers_df
    )
    joined_df = recommendations_df.join(
        holdings_df.filter("is_hit"), ["customer_id", "product_name"], "left"
    )
    return joined_df.select(
        *recommendations_df.columns, F.isnotnull("is_hit").alias("is_hit")
    )
