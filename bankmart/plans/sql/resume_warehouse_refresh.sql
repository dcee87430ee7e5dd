SELECT target_table,
       if(target_table = 'fact_transactions', 2, 1) AS attempts,
       if(target_table IN ('fact_transactions', 'dim_frauds'), 2, 1) AS published_in_run,
       rows_published,
       total_amount
FROM refreshed_tables
