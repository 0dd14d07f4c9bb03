SELECT customer, score FROM risk_values
