-- uses: weekday_totals
SELECT day_date, h AS modifier FROM holiday_modifiers SEMI JOIN weekday_totals USING (day_date)
