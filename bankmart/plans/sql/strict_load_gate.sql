WITH findings(source_table, bad, long, broken) AS (
    SELECT source_table, occurrences, 0, 0 FROM strict_cast_failures
    UNION ALL SELECT source_table, 0, long_values, 0 FROM check_column_widths
    UNION ALL SELECT 'stg_accounts', 0, 0, 1 FROM check_unique_account_no
    UNION ALL
    SELECT if(child_table = 'dim_accounts', 'stg_accounts', 'stg_transactions'), 0, 0, child_rows
    FROM check_foreign_keys
)
SELECT source_table,
       CAST(coalesce(sum(bad), 0) AS BIGINT) AS bad_values,
       CAST(coalesce(sum(long), 0) AS BIGINT) AS long_values,
       CAST(coalesce(sum(broken), 0) AS BIGINT) AS broken_constraints,
       count(bad) = 0 AS passed,
       if(count(bad) = 0, row_count, 0) AS rows_published
FROM loaded_row_counts
LEFT JOIN findings USING (source_table)
GROUP BY source_table, row_count
