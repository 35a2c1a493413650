-- uses: _column_counts, _numeric_summary, profile_categorical, iqr_outliers, target_correlation
SELECT
    column_name, null_count,
    n_rows - _column_counts.n_distinct AS duplicates,
    mean, stddev, median, top_value, top_count, outliers,
    correlation AS pago_correlation
FROM _column_counts
LEFT JOIN _numeric_summary USING (column_name)
LEFT JOIN profile_categorical USING (column_name)
LEFT JOIN iqr_outliers USING (column_name)
LEFT JOIN target_correlation USING (column_name)
