-- Gazetteer rows with typed coordinates and normalised keys.
WITH g AS ({gazetteer_keys})
SELECT postcode, place_name, state_code, latitude, longitude, postcode_key, place_key FROM g
