SELECT email, customerName, birthDay, score, risk_ts,
       if(born <= taken,
          year(taken) - year(born) - (strftime(taken, '%m%d') < strftime(born, '%m%d'))::INTEGER,
          NULL)::INTEGER AS age
FROM (
    SELECT *, CAST(make_timestamp(epoch_us(risk_ts)) AS DATE) AS taken,
           if(regexp_full_match(birthDay, '\d{4}-\d\d-\d\d') AND birthDay NOT LIKE '0000%',
              try_cast(birthDay AS DATE), NULL) AS born
    FROM profiles JOIN readings ON email = customer
)
