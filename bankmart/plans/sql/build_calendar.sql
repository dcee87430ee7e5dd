SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id,
       d AS full_date,
       CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS SMALLINT) AS quarter,
       CAST(month(d) AS SMALLINT) AS month,
       ['Januari', 'Februari', 'Maret', 'April', 'Mei', 'Juni', 'Juli', 'Agustus', 'September',
        'Oktober', 'November', 'Desember'][month(d)] AS month_name,
       CAST(week(d) AS INTEGER) AS week_of_year,
       CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(isodow(d) AS SMALLINT) AS day_of_week,
       ['Senin', 'Selasa', 'Rabu', 'Kamis', 'Jumat', 'Sabtu', 'Minggu'][isodow(d)] AS day_name,
       isodow(d) >= 6 AS is_weekend,
       EXISTS (SELECT 1 FROM bank_holidays WHERE holiday_date = d) AS is_holiday
FROM (SELECT CAST(t AS DATE) AS d
      FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) days(t))
