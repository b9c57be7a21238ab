"""DuckDB SQL fragments shared by the plans' reference queries."""


def floor_to_multiple(value: str, step: int) -> str:
    """Return SQL that rounds ``value`` down to a multiple of ``step``."""
    return f"(({value}) - (({value}) % {step} + {step}) % {step})"


def epoch_millis(timestamp: str) -> str:
    return f"({floor_to_multiple(f'epoch_us({timestamp})', 1000)} // 1000)"


def varint_hex(number: str) -> str:
    """Return SQL that encodes an integer as an Avro zigzag varint, in hexadecimal."""
    zigzag = f"if({number} < 0, -2 * {number}::HUGEINT - 1, 2 * {number}::HUGEINT)"
    return f"""array_to_string([
        printf('%02x', (rest % 128 + if(rest > 127, 128, 0))::INT)
        FOR rest IN [{zigzag} >> (7 * i) FOR i IN range(10) IF i = 0 OR {zigzag} >> (7 * i) > 0]
    ], '')"""


def _decoded(cte_prefix: str, topic: str, subject: str) -> str:
    """Build CTEs that recursively decode each Avro record value, one field at a time.

    The final CTE keeps only fully decoded records, with their field values as strings in ``found``.
    """
    return f"""
{cte_prefix}_walk AS (
    SELECT partition_id, record_offset, version_no,
           flatten([if(kind LIKE '[%', ['branch', 'string'], [kind])
                    FOR kind IN json_extract_string(schema_json, '$.fields[*].type')]) AS kinds,
           hex(record_value)[11:] AS rest, []::VARCHAR[] AS found
    FROM {topic} JOIN schema_versions ON hex(record_value)[:10] = printf('%010X', schema_id)
    WHERE subject_name = '{subject}'
    UNION ALL
    SELECT partition_id, record_offset, version_no,
           kinds[if(kind = 'branch' AND number = 0, 3, 2):],
           CASE kind WHEN 'float' THEN rest[9:] ELSE beyond[length(body) + 1:] END,
           CASE kind
               WHEN 'branch' THEN if(number = 0, found || [NULL], found)
               WHEN 'float' THEN found || [rest[7:8] || rest[5:6] || rest[3:4] || rest[1:2]]
               WHEN 'string' THEN found || [utf8]
               ELSE found || [number::VARCHAR]
           END
    FROM (
        SELECT *, kinds[1] AS kind,
               regexp_extract(rest, '^([89A-F].){{0,9}}[0-7].') AS digits,
               rest[length(digits) + 1:] AS beyond,
               list_sum([(('0x' || digits[2 * i + 1:2 * i + 2])::INT & 127)::HUGEINT << (7 * i)
                         FOR i IN range(length(digits) // 2)]) AS zigzag,
               if(zigzag % 2 = 0, zigzag // 2, -(zigzag + 1) // 2) AS number,
               if(kind = 'string' AND 2 * number BETWEEN 0 AND length(beyond),
                  beyond[:2 * number::BIGINT], '') AS body,
               try(decode(unhex(body))) AS utf8
        FROM {cte_prefix}_walk
        WHERE len(kinds) > 0
    )
    WHERE CASE kind
        WHEN 'int' THEN try_cast(number AS INT) IS NOT NULL
        WHEN 'long' THEN try_cast(number AS BIGINT) IS NOT NULL
        WHEN 'float' THEN length(rest) >= 8
        WHEN 'branch' THEN number IN (0, 1)
        WHEN 'string' THEN length(body) = 2 * number AND utf8 IS NOT NULL
    END
),
{cte_prefix}_values AS (
    SELECT *, {epoch_millis("record_ts")} AS arrived,
           {floor_to_multiple("arrived", 21_600_000)} AS batch,
           strftime(make_timestamp((arrived + 19800000) * 1000), '%Y-%m-%d/%H/%M') AS bucket
    FROM {cte_prefix}_walk JOIN {topic} USING (partition_id, record_offset)
    WHERE len(kinds) = 0
)"""


# ``sent``: successfully decoded records from the transactions topic.
SENT_CTE = f"""{_decoded("sent", "txn_topic", "transactions-value")},
sent AS (
    SELECT partition_id, record_offset, record_key, record_ts, arrived, batch, bucket, version_no,
           found[1]::INT AS user_id,
           found[2]::BIGINT AS transaction_timestamp_millis,
           unhex(found[3])::BIT::FLOAT AS amount,
           found[4] AS currency,
           found[5]::INT AS counterpart_id,
           coalesce(found[6], 'unknown') AS channel,
           found[7] AS memo
    FROM sent_values
)"""

# ``facts``: successfully decoded records from the history topic.
FACTS_CTE = f"""{_decoded("facts", "history_topic", "ml-features-historical-value")},
facts AS (
    SELECT partition_id, record_offset, arrived, bucket,
           found[1]::INT AS user_id,
           found[2]::BIGINT AS transaction_timestamp_millis,
           found[3]::BIGINT AS total_transactions_count
    FROM facts_values
)"""

# ``batched``: ``sent`` with the maximum event time across all earlier six-hour batches.
BATCHED_CTE = f"""{SENT_CTE},
batched AS (
    SELECT *, max(transaction_timestamp_millis) OVER (
               ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
           coalesce(transaction_timestamp_millis <= newest_before, false) AS is_late
    FROM sent
)"""

SCHEMA_ID = """
CASE WHEN hex(record_value) LIKE '00________%' THEN ('0x' || hex(record_value)[3:10])::BIGINT END"""

RUNNING_WINDOW = "OVER (PARTITION BY user_id ORDER BY transaction_timestamp_millis)"

_LOCAL_MIDNIGHT = floor_to_multiple(
    "transaction_timestamp_millis + 19800000", 86_400_000
)
EVENT_DAY = f"(DATE '1970-01-01' + ({_LOCAL_MIDNIGHT} // 86400000)::INT)"

# ``archived``: archive rows with their partition path, arrival minute, local day and running count.
ARCHIVED_CTE = rf"""
archived AS (
    SELECT *, string_split(source_file, '/') AS segments,
           segments[-4] || '/' || segments[-3] || '/' || segments[-2] AS folders,
           if(regexp_full_match(folders, '\d\d\d\d-\d\d-\d\d/\d\d/\d\d'), folders, 'unknown')
               AS bucket,
           if(regexp_full_match(segments[-4], '\d\d\d\d-\d\d-\d\d'), segments[-4], 'unknown')
               AS folder_day,
           epoch_ms(try_strptime(bucket, '%Y-%m-%d/%H/%M')) - 19800000 AS arrived,
           {EVENT_DAY} AS event_day,
           count(*) {RUNNING_WINDOW} AS total_transactions_count
    FROM txn_archive
)"""

TRANSACTION_FIELDS = (
    "user_id, transaction_timestamp_millis, amount, currency, counterpart_id"
)
HISTORY_FIELDS = "user_id, transaction_timestamp_millis, total_transactions_count"
