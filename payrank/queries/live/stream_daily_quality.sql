-- uses: _dated_feed
SELECT
    sent_at::date AS sent_day,
    count(*) AS deliveries,
    count(DISTINCT feed_id) AS messages,
    count(DISTINCT feed_id) FILTER (identificacion IS NULL) AS no_id,
    count(DISTINCT feed_id) FILTER (mes IS NULL) AS bad_month,
    count(DISTINCT feed_id) FILTER (saldo_capital IS NULL) AS no_balance,
    count(DISTINCT feed_id) FILTER (pago IS NULL OR pago NOT IN (0, 1)) AS unlabelled
FROM _dated_feed
GROUP BY sent_day
