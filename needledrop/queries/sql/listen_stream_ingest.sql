SELECT * EXCLUDE (broker_time, is_object) FROM decoded_listens
