"""Shared clauses of the plain SQL statements that stand beside the jobs.

Each ``*_SQL`` constant in this package says in the most direct DuckDB SQL what a job returns, with no
thought for scale. The tests run both and compare the rows.
"""


def epoch_seconds_sql(text: str) -> str:
    """SQL for the epoch seconds of an exactly spelled UTC time, else null."""
    parsed = f"try_strptime({text}, '%Y-%m-%dT%H:%M:%SZ')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%dT%H:%M:%SZ') = {text} THEN epoch({parsed})::BIGINT END"


def utc_timestamp_sql(seconds: str) -> str:
    """SQL for the UTC timestamp of epoch seconds."""
    return f"make_timestamp({seconds} * 1000000)"


def json_integer_sql(record: str, field: str) -> str:
    """SQL for a field that is a 64-bit JSON integer, else null."""
    is_integer = f"json_type({record}, '$.{field}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST({record} ->> '{field}' AS BIGINT) END"


def json_message_sql(record: str) -> str:
    """SQL for the nine typed columns of a JSON message."""
    return f"""
        {record} ->> 'senderAppType' AS sender_app_type,
        {json_integer_sql(record, "customerId")} AS customer_id,
        {json_integer_sql(record, "fromId")} AS from_id,
        {json_integer_sql(record, "toId")} AS to_id,
        CASE WHEN json_type({record}, '$.chatStartedByMessage') = 'BOOLEAN'
             THEN ({record} ->> 'chatStartedByMessage') = 'true' END AS chat_started_by_message,
        {json_integer_sql(record, "orderId")} AS order_id,
        {record} ->> 'orderStage' AS order_stage,
        {json_integer_sql(record, "courierId")} AS courier_id,
        {record} ->> 'messageSentTime' AS message_sent_time"""


def valid_messages_cte(messages: str) -> str:
    """The clause ``valid``: usable messages with their time as ``sent`` and their side as ``by_courier``."""
    return f"""valid AS (
    SELECT *, {epoch_seconds_sql("message_sent_time")} AS sent,
           sender_app_type IS NOT DISTINCT FROM 'Courier App' AS by_courier
    FROM {messages}
    WHERE order_id IS NOT NULL AND from_id IS NOT NULL AND sent IS NOT NULL
)"""


VALID_CTE = valid_messages_cte("chat_messages")

ORDER_CITY_CTE = """order_city AS (
    SELECT order_id, min(nullif(city_code, '')) AS city_code
    FROM delivery_orders WHERE order_id IS NOT NULL GROUP BY order_id
)"""

REPLIES_CTE = """replies AS (
    SELECT order_id, min(sent) AS started, min(sent) FILTER (from_id <> opener) - min(sent) AS delay
    FROM (SELECT *, first(from_id) OVER (PARTITION BY order_id ORDER BY sent, from_id) AS opener FROM valid)
    GROUP BY order_id
)"""

CONVERSATIONS_CTE = f"""{VALID_CTE}, {ORDER_CITY_CTE}, {REPLIES_CTE},
conversations AS (
    SELECT *, {utc_timestamp_sql("started")}::DATE AS start_date FROM replies LEFT JOIN order_city USING (order_id)
)"""

FILE_RECORDS_CTE = """parsed_files AS (
    SELECT * EXCLUDE (items),
           CASE WHEN len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) = len(items)
                THEN items END AS records
    FROM (
        SELECT *, CASE WHEN json_valid(content) THEN
                      CASE WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]') END
                  END AS items
        FROM input_files
    )
),
file_records AS (SELECT file_id, run_date, dataset, unnest(records) AS record FROM parsed_files)"""

FEED_LINES_CTE = f"""feed_lines AS (
    SELECT line_id, record IS NULL AS is_corrupt, {json_message_sql("record")},
           received_at, floor(epoch_us(received_at) / 1000000)::BIGINT AS received
    FROM (
        SELECT *, CASE WHEN json_valid(payload) THEN
                      CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END
                  END AS record
        FROM message_feed
    )
)"""
