"""Customer profiles, RFM scores, cohort retention, product holdings and churn."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankmart.functions.dates import month_index, month_start
from bankmart.functions.money import is_active_account, is_successful, sum_money, ratio
from bankmart.operators.joins import join_dimensions
from bankmart.operators.selection import exact_percentiles
from bankmart.risk.fraud import with_fraud_label
from bankmart.runtime import checkpoint

CHURN_ATTRIBUTES = (
    "age_group",
    "balance_segment",
    "credit_score_segment",
    "geography",
    "gender",
    "num_of_products",
    "is_active_member",
)


def build_customer_profiles(
    customers: DataFrame,
    accounts: DataFrame,
    facts: DataFrame,
    channels: DataFrame,
    alerts: DataFrame,
) -> DataFrame:
    """Summarize each customer's accounts, activity, primary channel and confirmed fraud count."""
    account_counts = accounts.groupBy("customer_id").agg(
        F.count("*").alias("account_count"),
        F.count_if(is_active_account()).alias("active_accounts"),
    )
    channel_activity = (
        with_fraud_label(facts, alerts)
        .groupBy("customer_id", "channel_id")
        .agg(
            F.count("*").alias("volume"),
            F.sum("amount").alias("value"),
            F.min("transaction_at").alias("first_at"),
            F.max("transaction_at").alias("last_at"),
            F.count_if("is_fraud").alias("frauds"),
        )
    )
    volume = F.col("volume")
    channel_sort_key = F.when(
        F.isnotnull("channel_id"), F.struct(-volume, "channel_id")
    )
    activity = (
        join_dimensions(
            channel_activity,
            {"channel_id": channels.select("channel_id", "is_digital")},
        )
        .groupBy("customer_id")
        .agg(
            F.sum(volume).alias("transaction_count"),
            sum_money("value").alias("total_value"),
            F.min("first_at").alias("first_transaction_at"),
            F.max("last_at").alias("last_transaction_at"),
            F.sum(F.when(F.col("is_digital"), volume)).alias("digital_count"),
            F.min_by("channel_id", channel_sort_key).alias("main_channel_id"),
            F.sum("frauds").alias("fraud_count"),
        )
    )

    def zero_if_null(name: str) -> Column:
        return F.zeroifnull(name).alias(name)

    joined = customers.join(account_counts, "customer_id", "left").join(
        activity, "customer_id", "left"
    )
    return joined.select(
        "customer_id",
        "segment",
        "age",
        zero_if_null("account_count"),
        zero_if_null("active_accounts"),
        zero_if_null("transaction_count"),
        "total_value",
        "first_transaction_at",
        "last_transaction_at",
        zero_if_null("digital_count"),
        "main_channel_id",
        zero_if_null("fraud_count"),
    )


def compute_rfm_scores(
    facts: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 (best) using successful transactions.

    A customer's score rises by one for each quintile threshold they strictly exceed, so ties get
    the same score. Comparing against the exact 20th, 40th, 60th and 80th percentiles avoids
    ranking all customers three times.
    """
    is_eligible = (
        is_successful() & F.isnotnull("amount") & (F.col("transaction_date") <= as_of)
    )
    rfm_metrics = checkpoint(
        facts.filter(is_eligible)
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("transaction_date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            sum_money("amount").alias("total_value"),
        )
        .join(customers.select("customer_id"), "customer_id")
    )
    score_inputs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("frequency"),
        "value_score": F.col("total_value"),
    }
    unpivoted = rfm_metrics.withColumns(score_inputs).unpivot(
        [], list(score_inputs), "score", "merit"
    )
    quintiles = {f"p{percent}": percent for percent in (20, 40, 60, 80)}
    percentiles = exact_percentiles(unpivoted, ["score"], "merit", quintiles)
    thresholds = dict(percentiles.select("score", F.array(*quintiles)).collect())

    def compute_score(name: str) -> Column:
        points = (
            (score_inputs[name] > threshold).cast("int")
            for threshold in thresholds.get(name, ())
        )
        return sum(points, F.lit(1))

    return rfm_metrics.withColumns({name: compute_score(name) for name in score_inputs})


def compute_cohort_retention(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the share of each registration cohort with a successful transaction in each month."""
    cohort_month = month_start("registration_date").alias("cohort_month")
    cohort_members = customers.select("customer_id", cohort_month).dropna()
    cohort_sizes = cohort_members.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_months = (
        facts.filter(is_successful())
        .select("customer_id", month_index("transaction_date").alias("active_month"))
        .distinct()
    )
    months_since = F.col("active_month") - month_index("cohort_month")
    active_counts = (
        active_months.join(cohort_members, "customer_id")
        .filter(months_since >= 0)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"))
    )
    retention = ratio(F.col("active_customers"), F.col("cohort_size")).alias(
        "retention"
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_customers", retention
    )


def compute_cross_holding(accounts: DataFrame) -> DataFrame:
    """Compute confidence and lift for each ordered pair of products held by the same customer.

    Basket size is bounded by the product catalogue, however many accounts a customer has.
    Identical baskets are aggregated before being exploded into pairs.
    """
    baskets = checkpoint(
        accounts.filter(is_active_account())
        .dropna(subset=["customer_id", "product_name"])
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("product_name")).alias("basket"))
        .groupBy("basket")
        .agg(F.count("*").alias("customers"))
    )
    total_holders = baskets.agg(F.sum("customers")).first()[0] or 0
    basket_items = baskets.withColumn("product_name", F.explode("basket"))
    holder_counts = basket_items.groupBy("product_name").agg(
        F.sum("customers").alias("holders")
    )
    pair_counts = (
        basket_items.withColumn(
            "other_product", F.explode(F.array_remove("basket", F.col("product_name")))
        )
        .groupBy("product_name", "other_product")
        .agg(F.sum("customers").alias("joint_holders"))
        .join(holder_counts, "product_name")
        .join(holder_counts.toDF("other_product", "other_holders"), "other_product")
    )
    confidence = ratio(F.col("joint_holders"), F.col("holders"))
    return pair_counts.select(
        "product_name",
        "other_product",
        "holders",
        "joint_holders",
        confidence.alias("confidence"),
        ratio(confidence * total_holders, F.col("other_holders")).alias("lift"),
    )


def compute_churn_by_attribute(churn: DataFrame) -> DataFrame:
    """Compute the churn rate for each attribute value and its lift over the overall rate."""
    string_attributes = churn.select(
        "exited", *[F.col(name).cast("string") for name in CHURN_ATTRIBUTES]
    )
    counts = (
        string_attributes.unpivot(
            "exited", list(CHURN_ATTRIBUTES), "trait", "trait_value"
        )
        .groupBy("trait", "trait_value")
        .agg(
            F.count("*").alias("customers"),
            F.count("exited").alias("labelled"),
            F.count_if("exited").alias("exits"),
        )
    )
    # Each customer appears once per attribute, so every partition sums to the overall totals.
    attribute_window = Window.partitionBy("trait")
    overall_rate = ratio(
        F.sum("exits").over(attribute_window), F.sum("labelled").over(attribute_window)
    )
    churn_rate = ratio(F.col("exits"), F.col("labelled"))
    return counts.withColumns(
        {"churn_rate": churn_rate, "lift": ratio(churn_rate, overall_rate)}
    )
