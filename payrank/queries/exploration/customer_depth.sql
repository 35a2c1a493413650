-- uses: clean_panel
SELECT
    n_months,
    count(*) AS customers,
    sum(own_rows)::bigint AS n_rows,
    count(*) FILTER (span > n_months) AS with_gaps,
    count(*) FILTER (paid) AS ever_paid
FROM (
    SELECT
        count(DISTINCT mes)::int AS n_months,
        count(*) AS own_rows,
        date_diff('month', min(mes), max(mes)) + 1 AS span,
        bool_or(pago = 1) AS paid
    FROM clean_panel
    WHERE identificacion IS NOT NULL AND mes IS NOT NULL
    GROUP BY identificacion
)
GROUP BY n_months
