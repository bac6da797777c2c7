"""Column expressions for a message's sender, order stage and validity."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlake.functions.times import is_utc_time

# The app names that the mart counts for each side, and the order stages in lifecycle order.
COURIER_APP = "Courier App"
CUSTOMER_APPS = ("Customer iOS",)
STAGES = ("PICKING_UP", "DELIVERING", "DELIVERED")

# The column of an enhanced message that holds its sent time in epoch seconds.
SENT = "message_sent_timestamp"


def is_from_courier() -> Column:
    """Return whether the message was sent from the courier app; never null."""
    return F.col("sender_app_type").eqNullSafe(COURIER_APP)


def is_from_customer_app(apps: Sequence[str] = CUSTOMER_APPS) -> Column:
    """Return whether the message was sent from one of the given customer apps.

    This is stricter than ``~is_from_courier()``: other customer apps count for neither side.
    """
    return F.col("sender_app_type").isin(list(apps))


def sender_side() -> Column:
    """Return ``courier`` for the courier app and ``customer`` for any other value, including null."""
    return F.when(is_from_courier(), "courier").otherwise("customer")


def is_chat_starter() -> Column:
    """Return whether the message is flagged as the one that started its chat."""
    return F.col("chat_started_by_message")


def stage_number() -> Column:
    """Return the 1-based position of the order stage in ``STAGES``; 0 if unrecognized and null if missing."""
    return F.array_position(F.lit(list(STAGES)), F.col("order_stage")).cast("int")


def is_valid() -> Column:
    """Return whether the message has an order ID, a sender ID and a valid sent time; never null."""
    has_ids = F.col("order_id").isNotNull() & F.col("from_id").isNotNull()
    return has_ids & is_utc_time(F.col("message_sent_time"))


def rejection_reason() -> Column:
    """Return the reason code of the first failed validation rule, or null for a valid message."""
    return (
        F.when(F.col("order_id").isNull(), "missing_order_id")
        .when(F.col("from_id").isNull(), "missing_from_id")
        .when(F.col("message_sent_time").isNull(), "missing_time")
        .when(~is_utc_time(F.col("message_sent_time")), "bad_time")
    )
