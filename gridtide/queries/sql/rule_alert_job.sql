SELECT * FROM raised_alerts
