SELECT unnest(range(TIMESTAMP '2017-01-01', TIMESTAMP '2018-01-01', INTERVAL 1 HOUR)) AS hour
