WITH RECURSIVE routes(account_id, hops, nearest_suspect) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, 0, account_id
    FROM trx_sample
    WHERE account_id IS NOT NULL AND login_attempts >= 5
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_suspect)
    FROM routes
    JOIN linked_accounts USING (account_id)
    WHERE neighbour NOT IN (SELECT account_id FROM recurring.routes)
    GROUP BY neighbour
)
SELECT * FROM routes
