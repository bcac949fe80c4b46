-- Every entry of the holiday list, with a real date.
SELECT holiday_date, holiday_name, holiday_type FROM holidays
