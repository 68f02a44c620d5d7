SELECT * FROM {{dashboard_refresh}}
