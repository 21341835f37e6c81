SELECT * EXCLUDE (age) FROM delivered_properties
