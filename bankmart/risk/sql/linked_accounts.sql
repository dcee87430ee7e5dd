-- Each pair of feed accounts that have used the same device, in both directions.
WITH uses AS (SELECT DISTINCT account_id, device_id FROM trx_sample)
SELECT DISTINCT one.account_id, other.account_id AS neighbour
FROM uses one
JOIN uses other ON one.device_id = other.device_id AND one.account_id != other.account_id
