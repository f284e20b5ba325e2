SELECT district_code || '-' || lease_nbr AS lease_id, * FROM ({{build_oil_production}})
