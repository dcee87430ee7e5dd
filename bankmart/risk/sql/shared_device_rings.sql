WITH RECURSIVE reach(account_id, reached) AS (
    SELECT DISTINCT account_id, account_id FROM trx_sample WHERE account_id IS NOT NULL
    UNION
    SELECT reach.account_id, neighbour FROM reach JOIN linked_accounts l ON l.account_id = reached
), members AS (
    SELECT account_id, min(reached) AS ring_id FROM reach GROUP BY account_id
), rings AS (
    SELECT ring_id,
           count(DISTINCT account_id) AS ring_accounts,
           count(DISTINCT device_id) AS ring_devices,
           count(*) AS ring_transactions
    FROM trx_sample
    JOIN members USING (account_id)
    GROUP BY ring_id
)
SELECT * FROM members JOIN rings USING (ring_id)
