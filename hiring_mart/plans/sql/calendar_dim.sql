-- The calendar sheet unchanged, date_key as an integer.
SELECT CAST(date_key AS INTEGER) AS date_key, full_date, day_of_week, day_num_in_month, day_name,
       week_num_in_year, month, month_name, quarter, year, month_end_flag, same_day_year_ago
FROM calendar_master
