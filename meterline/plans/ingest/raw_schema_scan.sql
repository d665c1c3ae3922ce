SELECT * FROM landed_raw
