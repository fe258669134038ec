SELECT * FROM latest_valid
