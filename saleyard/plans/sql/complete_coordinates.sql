-- Gazetteer rows carrying both coordinates.
SELECT postcode, place_name, state_name, state_code, latitude, longitude, accuracy
FROM gazetteer WHERE latitude IS NOT NULL AND longitude IS NOT NULL
