SELECT * FROM hourly_movements
