WITH rejected AS (
    SELECT risk_values.*,
           items[list_position(names, 'Customer')] ->> '$' AS capital_customer,
           coalesce(score_json ->> '$', items[list_position(names, 'Score')] ->> '$') AS score_text,
           coalesce(riskDate, items[list_position(names, 'RiskDate')] ->> '$') AS date_text
    FROM risk_values
    JOIN objects USING (topic, partition_id, record_offset)
    ANTI JOIN readings USING (partition_id, record_offset)
),
mended AS (
    SELECT partition_id, record_offset,
           coalesce(customer, capital_customer) AS customer,
           coalesce(score, CASE WHEN regexp_full_match(score_text, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
                                THEN try_cast(score_text AS FLOAT) END) AS score,
           CASE WHEN regexp_full_match(date_text, '\d{13}')
                    THEN make_timestamptz(date_text::BIGINT * 1000)
                WHEN regexp_full_match(date_text, '\d\d/\d\d/\d{4} \d\d:\d\d')
                    THEN try_strptime(date_text || ' +00', '%m/%d/%Y %H:%M %z')
                WHEN regexp_full_match(date_text,
                        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
                    THEN try_cast(date_text AS TIMESTAMPTZ) END AS risk_ts,
           concat_ws(',', if(rejected.customer IS NULL, 'customer', NULL),
                          if(rejected.score IS NULL, 'score', NULL),
                          if(rejected.risk_ts IS NULL, 'risk_ts', NULL)) AS repaired
    FROM rejected
)
SELECT * FROM mended WHERE customer IS NOT NULL AND isfinite(score) AND risk_ts IS NOT NULL
