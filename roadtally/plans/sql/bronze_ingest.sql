-- Bronze holds exactly the delivered rows.
SELECT * FROM station_readings
