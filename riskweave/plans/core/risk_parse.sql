SELECT customer, score, riskDate FROM risk_values
