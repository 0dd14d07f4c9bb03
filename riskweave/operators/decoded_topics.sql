-- The topics decoded in DuckDB: common table expressions that precede every query's statement.
-- A JSON object becomes the lists `names` and `items`, reversed, so the last of two fields counts.
WITH utf8 AS (
    -- Over hexadecimal bytes: a well-formed character (group 1), or the longest beginning of one.
    SELECT '([0-7].|(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB]|ED[89]|E[1-9ABCEF][89AB]).[89AB].'
           || '|(?:F0[9AB]|F48|F[123][89AB]).[89AB].[89AB].)'
           || '|(?:F0[9AB]|F48|F[123][89AB]).(?:[89AB].)?|(?:E0[AB]|ED[89]|E[1-9ABCEF][89AB]).|..'
           AS sequence
),
records AS (
    SELECT * REPLACE ('store_changes' AS topic) FROM store_changes
    UNION ALL BY NAME
    SELECT * REPLACE ('risk_events' AS topic) FROM risk_events
),
all_records AS (
    SELECT * FROM records
    UNION ALL BY NAME
    SELECT * REPLACE ('published_records' AS topic) FROM published_records
),
repaired_records AS (
    SELECT raw, decode(unhex(array_to_string(list_transform(
               regexp_extract_all(hex(raw), sequence, 1),
               lambda piece: if(piece != '', piece, 'EFBFBD')), ''))) AS text
    FROM (SELECT DISTINCT unnest([record_key, record_value]) AS raw FROM all_records), utf8
    WHERE raw IS NOT NULL AND try(decode(raw)) IS NULL
),
all_texts AS (
    SELECT all_records.*,
           CAST(make_timestamp(epoch_us(record_ts)) AS DATE) AS record_day,
           {'ts': record_ts, 'offset': record_offset, 'partition': partition_id} AS record_order,
           coalesce(try(decode(record_key)), bad_key.text) AS key_text,
           coalesce(try(decode(record_value)), bad_value.text) AS value_text
    FROM all_records
    LEFT JOIN repaired_records AS bad_key ON bad_key.raw = record_key
    LEFT JOIN repaired_records AS bad_value ON bad_value.raw = record_value
),
record_texts AS (SELECT * FROM all_texts WHERE topic != 'published_records'),
objects AS (
    SELECT *,
           coalesce(try(json_type(value_text)) = 'OBJECT', false) AS is_object,
           list_reverse(json_keys(if(is_object, value_text, NULL))) AS names,
           list_reverse(json_extract(if(is_object, value_text, NULL), '$.*')) AS items
    FROM (
        SELECT * FROM record_texts
        UNION ALL BY NAME
        SELECT 'risk_archive' AS topic, file_name, line_text AS value_text FROM risk_archive
    )
),
risk_documents AS (
    SELECT * EXCLUDE (names, items),
           items[list_position(names, 'customer')] ->> '$' AS customer,
           items[list_position(names, 'score')] AS score_json,
           CASE WHEN json_type(score_json) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                  OR (score_json ->> '$') IN ('NaN', 'Infinity', '-Infinity')
                THEN CAST(score_json ->> '$' AS FLOAT) END AS score,
           items[list_position(names, 'riskDate')] ->> '$' AS riskDate,
           CASE WHEN riskDate NOT LIKE '0000%' AND regexp_full_match(riskDate,
                    '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                    || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
                THEN try_cast(riskDate AS TIMESTAMPTZ) END AS risk_ts
    FROM objects
    WHERE topic != 'store_changes'
),
risk_values AS (SELECT * FROM risk_documents WHERE topic = 'risk_events'),
readings AS (
    SELECT * FROM risk_values WHERE customer IS NOT NULL AND isfinite(score) AND risk_ts IS NOT NULL
),
encoded_envelopes AS (
    SELECT *,
           items[list_position(names, 'key')] ->> '$' AS key,
           items[list_position(names, 'exitType')] ->> '$' AS exitType,
           items[list_position(names, 'existType')] ->> '$' AS existType,
           MAP {'true': true, 'false': false}[items[list_position(names, 'ch')]::VARCHAR] AS ch,
           MAP {'true': true, 'false': false}[items[list_position(names, 'incr')]::VARCHAR] AS incr,
           items[list_position(names, 'Incr')]::VARCHAR = 'true' AS capital_incr,
           items[list_position(names, 'value')] ->> '$' AS value,
           items[list_position(names, 'zSetEntries')] AS entry_list,
           items[list_position(names, 'zsetEntries')] AS twin_list,
           items[list_position(names, 'members')] AS member_list,
           if(json_type(entry_list) = 'ARRAY', json_array_length(entry_list), NULL)::INTEGER
               AS entry_count
    FROM objects
    WHERE topic = 'store_changes'
),
encoded_entries AS (
    SELECT record_order, entry_index, entry,
           list_reverse(json_keys(entry)) AS names,
           list_reverse(json_extract(entry, '$.*')) AS items,
           items[list_position(names, 'element')] ->> '$' AS element,
           items[list_position(names, 'score')] ->> '$' AS entry_score,
           coalesce(try_cast(items[list_position(names, 'score')]::VARCHAR AS DOUBLE),
                    try_cast(items[list_position(names, 'Score')]::VARCHAR AS DOUBLE)) AS number
    FROM (
        SELECT record_order, unnest(range(entry_count))::INTEGER AS entry_index,
               unnest(json_extract(entry_list, '$[*]')) AS entry
        FROM encoded_envelopes
    )
),
encoded_removals AS (
    SELECT record_order, unnest(json_extract(member_list, '$[*]')) ->> '$' AS element
    FROM encoded_envelopes
),
encoded_others AS (
    SELECT record_order, value AS element FROM encoded_envelopes
    UNION ALL
    SELECT record_order, unnest(json_extract(twin_list, '$[*].element')) ->> '$'
    FROM encoded_envelopes
),
base64_bytes AS MATERIALIZED (
    SELECT element, regexp_replace(element, '\s', '', 'g') AS bare, rtrim(bare, '=') AS digits,
           CASE WHEN regexp_full_match(bare,
                    '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}(==)?|[A-Za-z0-9+/]{3}=?)?')
                THEN from_base64(digits || repeat('=', (4 - length(digits) % 4) % 4)) END AS raw
    FROM (
        SELECT element FROM encoded_entries
        UNION SELECT element FROM encoded_removals
        UNION SELECT element FROM encoded_others
        UNION SELECT key FROM encoded_envelopes
    )
),
payloads AS (
    SELECT element, text,
           coalesce(try(json_type(text)) = 'OBJECT', false) AS is_document,
           list_reverse(json_keys(if(is_document, text, NULL))) AS names,
           list_reverse(json_extract(if(is_document, text, NULL), '$.*')) AS items,
           items[list_position(names, 'customerName')] ->> '$' AS customerName,
           items[list_position(names, 'email')] ->> '$' AS email,
           items[list_position(names, 'phone')] ->> '$' AS phone,
           items[list_position(names, 'birthDay')] ->> '$' AS birthDay
    FROM (
        SELECT element, try(decode(raw)) AS text FROM base64_bytes WHERE text IS NOT NULL
        UNION ALL
        SELECT element, decode(unhex(array_to_string(list_transform(
                   regexp_extract_all(hex(raw), sequence, 1),
                   lambda piece: if(piece != '', piece, 'EFBFBD')), '')))
        FROM base64_bytes, utf8
        WHERE try(decode(raw)) IS NULL
    )
),
envelopes AS (
    SELECT encoded_envelopes.*, payloads.text AS store_key
    FROM encoded_envelopes LEFT JOIN payloads ON payloads.element = key
),
entries AS (
    SELECT encoded_entries.* EXCLUDE (names, items), payloads.* EXCLUDE (element, names, items)
    FROM encoded_entries LEFT JOIN payloads USING (element)
),
removals AS (SELECT * FROM encoded_removals JOIN payloads USING (element)),
customer_records AS (
    SELECT * FROM envelopes
    LEFT JOIN (SELECT * FROM entries WHERE entry_index = 0) USING (record_order)
),
profiles AS (
    SELECT partition_id, record_offset, record_ts, record_order,
           email, customerName, phone, birthDay, split_part(birthDay, '-', 1) AS birthYear
    FROM customer_records
    WHERE email IS NOT NULL AND birthDay IS NOT NULL
),
newest_profiles AS (
    SELECT *, if(regexp_full_match(birthYear, '[0-9]{4}'), birthYear, NULL)::INTEGER AS birth_year
    FROM profiles
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY record_order DESC) = 1
),
snapshot_profiles AS (
    SELECT email, customer_name AS customerName, phone, birth_day AS birthDay
    FROM customer_snapshot
    WHERE email IS NOT NULL AND birth_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY entry_no DESC) = 1
),
pairs AS (
    SELECT email, birthYear, customer, score,
           profiles.record_ts AS profile_ts, risk_values.record_ts, record_day
    FROM profiles JOIN risk_values ON email = customer
),
delivered AS (
    SELECT record_ts,
           if(try(json_type(value_text)) = 'OBJECT', value_text, NULL) AS document,
           list_reverse(json_keys(document)) AS names,
           list_reverse(json_extract(document, '$.*')) AS items,
           items[list_position(names, 'email')] ->> '$' AS email,
           items[list_position(names, 'birthYear')] ->> '$' AS birthYear,
           items[list_position(names, 'customer')] ->> '$' AS customer,
           items[list_position(names, 'score')] ->> '$' AS score_text,
           CASE WHEN regexp_full_match(score_text,
                    '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?|NaN|-?Infinity')
                THEN CAST(score_text AS FLOAT) END AS score
    FROM all_texts
    WHERE topic = 'published_records'
      AND email IS NOT NULL AND birthYear IS NOT NULL AND customer IS NOT NULL
),
published AS (
    SELECT customer AS key,
           '{"email":' || to_json(email) || ',"birthYear":' || to_json(birthYear)
               || ',"customer":' || to_json(customer)
               || CASE WHEN score IS NULL THEN ''
                       WHEN isnan(score) THEN ',"score":"NaN"'
                       WHEN isinf(score) THEN ',"score":"' || if(score < 0, '-', '') || 'Infinity"'
                       WHEN score = 0 OR (abs(score) >= 0.001 AND abs(score) < 1e7)
                           THEN ',"score":' || score
                       ELSE ',"score":' || regexp_replace(regexp_replace(
                           list_filter(
                               list_transform(range(9), lambda n: printf('%.' || n || 'E', score)),
                               lambda spelling: spelling::FLOAT = score)[1],
                           '^(-?\d)E', '\1.0E'), 'E\+?(-?)0*', 'E\1') END
               || '}' AS value
    FROM pairs
)
