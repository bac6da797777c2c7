"""Repeat contact and cohort retention metrics for customers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlake.functions.messages import SENT
from chatlake.functions.times import WEEK, calendar_months_between, utc_month
from chatlake.operators.enhance import read_valid_messages
from chatlake.plain_sql import VALID_CTE, utc_timestamp_sql
from chatlake.scaling.running import SortedGroups, running_max, total
from chatlake.scaling.skew import HotKeys
from chatlake.storage.workspace import materialize


def build_contact_history(messages: DataFrame) -> DataFrame:
    """Return each contact with the time since the customer's previous one and their count for the prior 7 days.

    To avoid a self-join, each contact increments a running count one second after it starts and decrements
    it a week later.
    """
    with_customer = messages.filter(F.col("customer_id").isNotNull())
    contacts = materialize(
        with_customer.groupBy("customer_id", "order_id").agg(
            F.min(SENT).alias("started_at")
        ),
        "contacts",
    )
    events = [
        F.struct(
            (F.col("started_at") + offset).alias("second"), F.lit(delta).alias("change")
        )
        for offset, delta in [(0, 0), (1, 1), (1 + WEEK, -1)]
    ]
    is_contact = F.col("change") == 0
    timeline = contacts.select("customer_id", "order_id", F.inline(F.array(*events)))
    latest_start = running_max(F.when(is_contact, F.col("second")))
    running_counts = (
        SortedGroups.cut_hot(
            timeline,
            HotKeys.of(contacts, "customer_id"),
            ["second", is_contact, "order_id"],
        )
        .with_preceding(
            previous_start=latest_start, contacts_prior_7d=total(F.col("change"))
        )
        .rows()
    )
    return running_counts.filter(is_contact).select(
        "customer_id",
        "order_id",
        F.col("second").alias("started_at"),
        (F.col("second") - F.col("previous_start")).alias("seconds_since_previous"),
        "contacts_prior_7d",
    )


def compute_cohort_retention(messages: DataFrame) -> DataFrame:
    """Group customers into cohorts by first active month and compute each cohort's monthly retention."""
    monthly_activity = (
        messages.filter(F.col("customer_id").isNotNull())
        .select("customer_id", utc_month(SENT).alias("active_month"))
        .distinct()
        .withColumn(
            "cohort_month",
            F.min("active_month").over(Window.partitionBy("customer_id")),
        )
    )
    months_since = calendar_months_between(
        F.col("cohort_month"), F.col("active_month")
    ).alias("months_since")
    return (
        monthly_activity.groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("active_share", F.col("active_customers") / F.col("cohort_size"))
    )


def repeat_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each customer's contact history to identify customers with recurring issues.

    A contact is a customer-order pair. The prior 7-day count excludes contacts that started in the same second.
    """
    return build_contact_history(read_valid_messages(spark, data_dir))


def customer_chat_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for customers grouped by the month of their first chat.

    A customer is active in a month if any message sent that month has their ``customer_id``.
    """
    return compute_cohort_retention(read_valid_messages(spark, data_dir))


CONTACT_HISTORY_SQL = f"""
WITH {VALID_CTE}
SELECT *, started_at - lag(started_at) OVER (PARTITION BY customer_id ORDER BY started_at, order_id)
              AS seconds_since_previous,
       count(*) OVER (PARTITION BY customer_id ORDER BY started_at RANGE BETWEEN {WEEK} PRECEDING AND 1 PRECEDING)
           AS contacts_prior_7d
FROM (SELECT customer_id, order_id, min(sent) AS started_at FROM valid WHERE customer_id IS NOT NULL GROUP BY ALL)
"""

COHORT_RETENTION_SQL = f"""
WITH {VALID_CTE},
activity AS (
    SELECT customer_id, date_trunc('month', {utc_timestamp_sql("sent")})::DATE AS active_month
    FROM valid WHERE customer_id IS NOT NULL
),
members AS (
    SELECT customer_id, min(active_month) AS cohort_month, count(*) OVER (PARTITION BY cohort_month) AS size
    FROM activity GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, size AS cohort_size,
       active_customers / size AS active_share
FROM activity JOIN members USING (customer_id) GROUP BY cohort_month, months_since, size
"""
