SELECT * FROM status_periods
