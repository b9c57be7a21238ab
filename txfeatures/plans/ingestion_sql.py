"""DuckDB reference queries for the ingestion plans."""

from txfeatures.plans.shared_sql import (
    SCHEMA_ID,
    SENT_CTE,
    TRANSACTION_FIELDS,
    floor_to_multiple,
    epoch_millis,
    varint_hex,
)

REJECTED_SUBMISSIONS = """
SELECT * FROM (
    SELECT submission_id, field_name,
           CASE WHEN text IS NULL THEN 'missing'
                WHEN field_name LIKE '%_id' AND NOT regexp_full_match(text, '-?[0-9]+')
                    THEN 'not_integer'
                WHEN field_name LIKE '%_id' AND try_cast(text AS INT) IS NULL THEN 'out_of_range'
                WHEN field_name = 'amount' AND isfinite(try_cast(amount AS FLOAT)) IS NOT TRUE
                    THEN 'out_of_range'
           END AS reason
    FROM txn_submissions, LATERAL (VALUES
        ('user_id', user_id), ('occurred_at', epoch_us(occurred_at)::VARCHAR),
        ('amount', amount::VARCHAR), ('currency', currency), ('counterpart_id', counterpart_id)
    ) AS fields(field_name, text)
)
WHERE reason IS NOT NULL
"""

# Omits ``partition_id``: the only requirement is that equal keys map to the same partition.
PUBLISH_TRANSACTIONS = f"""
WITH valid AS (
    SELECT submission_id, user_id::INT AS payer, {epoch_millis("occurred_at")} AS moment,
           printf('%08x', (round_even(amount, 2) + 0.0)::FLOAT::BIT::UINTEGER) AS bits,
           currency, strlen(currency) AS currency_bytes, counterpart_id::INT AS counterpart
    FROM txn_submissions ANTI JOIN ({REJECTED_SUBMISSIONS}) USING (submission_id)
)
SELECT submission_id, printf('%02d', payer) AS record_key,
       (SELECT printf('%010x', arg_max(schema_id, version_no))
        FROM schema_versions WHERE subject_name = 'transactions-value')
       || {varint_hex("payer")} || {varint_hex("moment")}
       || bits[7:8] || bits[5:6] || bits[3:4] || bits[1:2]
       || {varint_hex("currency_bytes")} || lower(hex(currency)) || {varint_hex("counterpart")}
       || '0e' || lower(hex('unknown')) || '00' AS value_hex
FROM valid
"""

TRANSACTIONS_VIEW = f"""
WITH RECURSIVE {SENT_CTE}
SELECT partition_id, record_offset, try(decode(record_key)) AS record_key, user_id,
       transaction_timestamp_millis, amount::DOUBLE AS amount, currency, counterpart_id,
       CASE WHEN transaction_timestamp_millis BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamptz(transaction_timestamp_millis * 1000) END AS transaction_ts,
       make_timestamp({floor_to_multiple("arrived", 1000)} * 1000) AS ingestion_ts
FROM sent
"""

DEAD_LETTER_RECORDS = f"""
WITH RECURSIVE {SENT_CTE},
failed AS (
    SELECT *, {SCHEMA_ID} AS schema_id
    FROM txn_topic ANTI JOIN sent USING (partition_id, record_offset)
)
SELECT partition_id, record_offset,
       CASE WHEN record_value IS NULL THEN 'null_value'
            WHEN schema_id IS NULL THEN 'bad_header'
            WHEN subject_name = 'transactions-value' THEN 'bad_body'
            ELSE 'unknown_schema'
       END AS reason,
       schema_id, octet_length(record_value)::INT AS value_bytes
FROM failed LEFT JOIN schema_versions USING (schema_id)
"""

SCHEMA_EVOLUTION = f"""
WITH RECURSIVE {SENT_CTE}
SELECT partition_id, record_offset, version_no, {TRANSACTION_FIELDS}, channel, memo FROM sent
"""

# Omits ``run_no``, which depends on where the first run stops.
RESUME_FROM_SAVED_OFFSETS = """
SELECT partition_id, record_offset, octet_length(record_value)::INT AS value_bytes
FROM txn_topic
LEFT JOIN (FROM consumer_offsets WHERE group_name = 'features') USING (partition_id)
WHERE next_offset IS NULL OR record_offset >= next_offset
"""
