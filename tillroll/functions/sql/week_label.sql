strftime(date_trunc('week', dt), '%Y%m%d')
