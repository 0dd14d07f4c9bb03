SELECT entry_no, 'customer_docs' AS key,
       '{"key":"' || to_base64(encode('customer_docs'))
           || '","existType":"NONE","ch":false,"incr":false,"zSetEntries":[{"element":"'
           || to_base64(encode('{' || concat_ws(',',
                  '"customerName":' || to_json(customer_name), '"email":' || to_json(email),
                  '"phone":' || to_json(phone), '"birthDay":' || to_json(birth_day)) || '}'))
           || '","score":0.0}]}' AS value
FROM customer_snapshot
