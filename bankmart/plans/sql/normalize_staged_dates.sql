SELECT source_table, column_name,
       CASE WHEN raw_value IS NULL THEN 'MISSING'
            WHEN iso IS NOT NULL THEN 'ISO'
            WHEN month_first IS NOT NULL THEN 'MONTH_FIRST'
            WHEN day_first IS NOT NULL THEN 'DAY_FIRST'
            ELSE 'BAD' END AS matched_form,
       count(*) AS value_count, min(moment) AS earliest_at, max(moment) AS latest_at
FROM staged_dates
GROUP BY ALL
