SELECT *, if(raw_moisture_pct BETWEEN 0 AND 100, raw_moisture_pct, NULL) AS clean_moisture_pct
FROM readings
