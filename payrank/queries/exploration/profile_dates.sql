-- uses: clean_panel
SELECT
    column_name,
    count(day) AS n_values,
    min(day) + floor(avg(offset_days))::int AS mean,
    min(day) AS min_value,
    min(day) + floor(quantile_cont(offset_days, 0.25))::int AS q1,
    min(day) + floor(quantile_cont(offset_days, 0.5))::int AS median,
    min(day) + floor(quantile_cont(offset_days, 0.75))::int AS q3,
    max(day) AS max_value
FROM (
    SELECT column_name, day, day - min(day) OVER (PARTITION BY column_name) AS offset_days
    FROM clean_panel UNPIVOT INCLUDE NULLS (day FOR column_name IN (mes, antiguedad_deuda))
)
GROUP BY column_name
