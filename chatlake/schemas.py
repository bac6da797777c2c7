"""Explicit schemas for all job inputs. Schema inference is never used."""

from typing import NamedTuple


class JsonField(NamedTuple):
    """Mapping from a source JSON field to a typed column."""

    json_name: str
    column: str
    sql_type: str


# Field mappings for raw message and order records.
MESSAGE_FIELDS = (
    JsonField("senderAppType", "sender_app_type", "string"),
    JsonField("customerId", "customer_id", "bigint"),
    JsonField("fromId", "from_id", "bigint"),
    JsonField("toId", "to_id", "bigint"),
    JsonField("chatStartedByMessage", "chat_started_by_message", "boolean"),
    JsonField("orderId", "order_id", "bigint"),
    JsonField("orderStage", "order_stage", "string"),
    JsonField("courierId", "courier_id", "bigint"),
    JsonField("messageSentTime", "message_sent_time", "string"),
)
ORDER_FIELDS = (
    JsonField("orderId", "order_id", "bigint"),
    JsonField("cityCode", "city_code", "string"),
)

# Messages have no ID, so these nine columns form a composite key.
MESSAGE_COLUMNS = tuple(field.column for field in MESSAGE_FIELDS)

MESSAGE_SCHEMA = ", ".join(
    f"{field.column} {field.sql_type}" for field in MESSAGE_FIELDS
)
TIME_COLUMNS_SCHEMA = "message_sent_timestamp bigint, year int, month int"

CHAT_MESSAGES_SCHEMA = f"{MESSAGE_SCHEMA}, run_date date"
ENHANCED_MESSAGES_SCHEMA = f"{CHAT_MESSAGES_SCHEMA}, {TIME_COLUMNS_SCHEMA}"
DELIVERY_ORDERS_SCHEMA = "order_id bigint, city_code string, run_date date"
INPUT_FILES_SCHEMA = (
    "file_id bigint, run_date date, dataset string, file_name string, content string"
)
CITIES_SCHEMA = "city_code string, city_name string, market string, time_zone string"

# These timestamps are in UTC but stored without a time zone. Declaring them as timestamp_ltz reads the
# stored microseconds unchanged, regardless of the session time zone.
MESSAGE_FEED_SCHEMA = "line_id bigint, received_at timestamp_ltz, payload string"
LAKE_FILES_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp_ltz"

# Schemas of the tables in a data directory, by table name.
TABLE_SCHEMAS = {
    "chat_messages": CHAT_MESSAGES_SCHEMA,
    "delivery_orders": DELIVERY_ORDERS_SCHEMA,
    "input_files": INPUT_FILES_SCHEMA,
    "message_feed": MESSAGE_FEED_SCHEMA,
    "lake_files": LAKE_FILES_SCHEMA,
    "cities": CITIES_SCHEMA,
}
