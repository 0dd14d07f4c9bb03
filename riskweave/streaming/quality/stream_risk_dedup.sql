SELECT DISTINCT customer, risk_ts, score FROM readings
