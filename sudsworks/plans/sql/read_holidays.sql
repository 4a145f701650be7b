-- needs: 
SELECT holiday_date AS date, name FROM holiday_calendar WHERE year = 2025
