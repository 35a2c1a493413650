-- uses: _monthly_panel, stream_panel_upsert
SELECT
    identificacion, mes,
    CASE WHEN feed_id IS NULL THEN 'kept' WHEN row_id IS NULL THEN 'inserted' ELSE 'updated' END AS outcome,
    row_id, feed_id,
    if(feed_id IS NULL, p.banco, f.banco) AS banco,
    if(feed_id IS NULL, p.saldo_capital, f.saldo_capital) AS saldo_capital,
    if(feed_id IS NULL, p.dias_mora, f.dias_mora) AS dias_mora,
    if(feed_id IS NULL, p.pago, f.pago) AS pago
FROM _monthly_panel p FULL JOIN stream_panel_upsert f USING (identificacion, mes)
