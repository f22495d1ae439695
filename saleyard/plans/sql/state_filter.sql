-- In-state gazetteer rows: state code upper-cased (untrimmed) equal to 'NSW'.
SELECT postcode, place_name, state_name, state_code, latitude, longitude, accuracy
FROM gazetteer WHERE upper(state_code) = 'NSW'
