-- Reference result of accepted_sector_values, appended to common.sql.
SELECT symbol, company_name, sector,
       CASE WHEN sector IS NULL THEN 'missing' ELSE 'not_accepted' END AS problem
FROM sector_map
WHERE sector IS NULL OR sector NOT IN ('Financial Services', 'Information Technology', 'Energy', 'Consumer Goods',
    'Automobile', 'Pharmaceuticals', 'Metals & Mining', 'Cement & Building Materials', 'Telecommunication',
    'Power', 'Infrastructure', 'Media & Entertainment', 'Chemicals & Fertilisers')
