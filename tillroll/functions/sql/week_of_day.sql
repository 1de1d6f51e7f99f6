CAST(date_trunc('week', dt) AS DATE)
