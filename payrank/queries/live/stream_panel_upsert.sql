-- uses: _dated_feed
SELECT identificacion, mes, feed_id, sent_at, banco, saldo_capital, dias_mora, pago
FROM _dated_feed
WHERE identificacion IS NOT NULL AND mes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY identificacion, mes ORDER BY sent_at DESC, feed_id DESC) = 1
