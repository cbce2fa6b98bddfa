SELECT * EXCLUDE (broker_time, is_object, price_picos) FROM decoded_interactions WHERE is_object
