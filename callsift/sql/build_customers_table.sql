-- Customers by phone in one form; calls in the order of their start, then call_id.
WITH bare AS (SELECT *, replace(customer_phone, ' ', '') AS p FROM loaded_calls),
rows AS (SELECT * EXCLUDE (customer_phone, p), CASE WHEN regexp_full_match(p, '[0-9]{10}') THEN '+91' || p ELSE p END AS customer_phone FROM bare WHERE p <> ''),
placed AS (SELECT *, row_number() OVER (PARTITION BY customer_phone ORDER BY start_time NULLS FIRST, call_id) AS place,
                  is_amount_imputed = false AND amount_promised IS NOT NULL AS is_real FROM rows)
SELECT customer_phone, count(*) AS calls, first(start_time ORDER BY place DESC) AS last_call, first(call_outcome ORDER BY place DESC) AS last_outcome,
       count(*) - coalesce(max(place) FILTER (call_outcome = 'connected'), 0) AS calls_since_connected,
       coalesce(bool_or(disposition_code = 'DNC'), false) AS do_not_call, count(*) FILTER (is_real) AS promises,
       first(amount_promised ORDER BY place DESC) FILTER (is_real) AS last_promise, first(start_time ORDER BY place DESC) FILTER (is_real) AS last_promise_call
FROM placed GROUP BY customer_phone
