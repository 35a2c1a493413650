-- uses: _numeric_summary
SELECT * FROM _numeric_summary WHERE column_name != 'antiguedad_deuda_dias'
