SELECT count(*) AS gprs_rows FROM gprs_data
