-- Region of the raw postcode by ordered inclusive ranges; first match wins.
WITH f AS ({sale_fields}),
p AS (SELECT source_file, line_no, postcode AS postcode_raw,
        CASE WHEN regexp_full_match(postcode, '{ws}*[+-]?[0-9]+{ws}*')
             THEN TRY_CAST(regexp_replace(postcode, '^{ws}+|{ws}+$', '', 'g') AS DECIMAL(38, 0)) END AS n
      FROM f)
SELECT source_file, line_no, postcode_raw,
  CASE
    WHEN n BETWEEN 2000 AND 2234 THEN 'Sydney Metropolitan'
    WHEN n BETWEEN 2250 AND 2263 THEN 'Central Coast'
    WHEN n BETWEEN 2500 AND 2530 THEN 'Illawarra'
    WHEN n IN (2535, 2536) OR n BETWEEN 2538 AND 2541 THEN 'Shoalhaven'
    WHEN n IN (2533, 2571) OR n BETWEEN 2575 AND 2579 THEN 'Southern Highlands'
    WHEN n BETWEEN 2280 AND 2330 THEN 'Hunter'
    WHEN n BETWEEN 2280 AND 2326 THEN 'Newcastle'
    WHEN n BETWEEN 2773 AND 2787 THEN 'Blue Mountains'
    WHEN n BETWEEN 2431 AND 2490 OR n BETWEEN 2830 AND 2844 THEN 'Northern NSW'
    WHEN n BETWEEN 2640 AND 2737 THEN 'Riverina'
    WHEN n IN (2329, 2798) THEN 'Central West and Orana'
    WHEN n = 2831 OR n BETWEEN 2877 AND 2879 THEN 'Far West'
    ELSE 'Unknown' END AS region
FROM p
