-- uses: offers
SELECT marketplace, seller_id, count(*) AS offer_estimate,
    sum(count(*)) OVER (PARTITION BY marketplace)::BIGINT AS offer_total
FROM offers GROUP BY marketplace, seller_id
QUALIFY offer_estimate >= 0.002 * offer_total
