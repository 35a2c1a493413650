-- uses: _monthly_panel
SELECT a.identificacion, a.mes, a.row_id, a.pago, b.pago AS pago_siguiente
FROM _monthly_panel a
LEFT JOIN _monthly_panel b
    ON b.identificacion = a.identificacion AND b.mes = a.mes + INTERVAL 1 MONTH AND b.pago IN (0, 1)
