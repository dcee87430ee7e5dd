WITH moments AS (
    SELECT DISTINCT column_name, raw_value, iso, moment
    FROM staged_dates WHERE source_table = 'stg_transactions'
), numbers AS (
    SELECT raw_value,
           if(raw_value SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+) *',
              TRY_CAST(raw_value AS DECIMAL(18, 2)), NULL) AS plain,
           coalesce(plain, if(raw_value SIMILAR TO ' *[+-]?(\d+|\d{1,3}(\.\d{3})+),\d\d *',
              TRY_CAST(replace(replace(raw_value, '.', ''), ',', '.') AS DECIMAL(18, 2)), NULL)) AS money
    FROM (SELECT DISTINCT unnest([amount, balance_before, balance_after]) AS raw_value
          FROM stg_transactions)
), quarantined AS (
    SELECT s.transaction_id, s AS staged, d.moment::DATE AS day, t.moment AS time, a.money,
           list_count([s.transaction_date, s.transaction_at, s.amount, balance_before, balance_after])
               AS given,
           list_count([d.moment, t.moment]) + list_count([a.money, b.money, c.money]) = given
               AS is_repaired
    FROM stg_transactions s
    LEFT JOIN moments d ON d.column_name = 'transaction_date' AND d.raw_value = s.transaction_date
    LEFT JOIN moments t ON t.column_name = 'transaction_at' AND t.raw_value = s.transaction_at
    LEFT JOIN numbers a ON a.raw_value = s.amount
    LEFT JOIN numbers b ON b.raw_value = s.balance_before
    LEFT JOIN numbers c ON c.raw_value = s.balance_after
    WHERE s.transaction_id IS NOT NULL
      AND list_count([d.iso, t.iso]) + list_count([a.plain, b.plain, c.plain]) < given
), ids AS (
    SELECT transaction_id, count(*) AS rows_quarantined,
           count(*) FILTER (is_repaired) AS rows_repaired,
           first({day: day, time: time, money: money} ORDER BY staged) FILTER (is_repaired) AS best
    FROM quarantined
    GROUP BY transaction_id
)
SELECT ids.transaction_id, rows_quarantined, rows_repaired,
       CASE WHEN f.transaction_id IS NOT NULL THEN 'ALREADY_LOADED'
            WHEN rows_repaired > 0 THEN 'RECOVERED' ELSE 'STILL_MISSING' END AS outcome,
       if(outcome = 'RECOVERED', best.day, f.transaction_date) AS transaction_date,
       if(outcome = 'RECOVERED', best.time, f.transaction_at) AS transaction_at,
       if(outcome = 'RECOVERED', best.money, f.amount) AS amount
FROM ids LEFT JOIN fact_transactions f ON f.transaction_id = ids.transaction_id
