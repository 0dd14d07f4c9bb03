SELECT partition_id, record_offset, customer, score, riskDate, risk_ts FROM risk_values
