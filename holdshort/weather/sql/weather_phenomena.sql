SELECT station, observed_at, COLUMNS('^wx_') FROM routine_reports
