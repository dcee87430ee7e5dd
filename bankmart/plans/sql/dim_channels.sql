SELECT channel_id,
       coalesce(MAP {'ATM': 'ATM', 'Mobile Banking': 'MB', 'Internet Banking': 'IB',
                     'Teller': 'TELLER', 'EDC / Mesin Kasir': 'EDC',
                     'Call Center / IVR,DIGITAL': 'CS'}[s.channel_name], 'NULL') AS channel_code,
       channel_name,
       MAP {'ATM': 'PHYSICAL', 'TELLER': 'PHYSICAL', 'EDC': 'PHYSICAL',
            'MB': 'DIGITAL', 'IB': 'DIGITAL', 'CS': 'DIGITAL'}[s.channel_code] AS channel_category,
       s.channel_category IS NOT DISTINCT FROM 'DIGITAL' AS is_digital,
       description
FROM stg_channels s
WHERE channel_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY s) = 1
