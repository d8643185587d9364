-- Address text cut to its limit where only trailing spaces exceed it.
SELECT id,
       CASE WHEN length(rtrim(name, ' ')) <= 255 THEN left(name, 255) ELSE name END AS name,
       CASE WHEN length(rtrim(unit_number, ' ')) <= 10 THEN left(unit_number, 10) ELSE unit_number END AS unit_number,
       CASE WHEN length(rtrim(street_number, ' ')) <= 10 THEN left(street_number, 10) ELSE street_number END AS street_number,
       CASE WHEN length(rtrim(address, ' ')) <= 255 THEN left(address, 255) ELSE address END AS address,
       CASE WHEN length(rtrim(city, ' ')) <= 10 THEN left(city, 10) ELSE city END AS city,
       CASE WHEN length(rtrim(region, ' ')) <= 10 THEN left(region, 10) ELSE region END AS region,
       CASE WHEN length(rtrim(zone, ' ')) <= 10 THEN left(zone, 10) ELSE zone END AS zone,
       CASE WHEN length(rtrim(aditional_info, ' ')) <= 255 THEN left(aditional_info, 255) ELSE aditional_info END AS aditional_info
FROM address
