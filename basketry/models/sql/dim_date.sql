SELECT * FROM time_slots
