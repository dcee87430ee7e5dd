SELECT account_id, account_no, count(*) OVER (PARTITION BY account_no) AS holders
FROM dim_accounts
WHERE account_no IS NOT NULL
QUALIFY holders > 1
