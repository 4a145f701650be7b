-- needs:
firsts AS (SELECT * FROM signup_cards QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY signed_on, card_id) = 1),
spelled AS (
  SELECT CAST(date_trunc('month', signed_on) AS DATE) AS month, nullif(regexp_replace(trim(lower(nfc_normalize(source)), ' '), ' +', ' ', 'g'), '') AS source,
    coalesce(referrer_id <> customer_id AND referrer_id IN (SELECT customer_id FROM customer_exports), false) AS referred
  FROM firsts
)
SELECT month, source, count(*) AS n_customers, count(*) / CAST(sum(count(*)) OVER (PARTITION BY month) AS DOUBLE) AS share,
  count(*) FILTER (referred) AS n_referred, count(*) FILTER (referred) / CAST(count(*) AS DOUBLE) AS referred_share
FROM spelled GROUP BY month, source
