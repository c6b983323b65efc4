SELECT phone_form, count(*) AS rows, count(DISTINCT customer_phone) AS distinct_phones
FROM (
  SELECT customer_phone,
         CASE WHEN customer_phone IS NULL THEN 'missing'
              WHEN trim(customer_phone) = '' THEN 'blank'
              WHEN regexp_matches(customer_phone, '^\+91[0-9]{10}$') THEN 'country_code_and_10_digits'
              WHEN regexp_matches(customer_phone, '^[0-9]{10}$') THEN '10_digits_without_country_code'
              WHEN regexp_matches(customer_phone, '^\+91[0-9 ]+$') THEN 'country_code_with_spaces'
              ELSE 'other' END AS phone_form
  FROM call_logs
) GROUP BY phone_form
