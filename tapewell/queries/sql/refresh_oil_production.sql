WITH {{parts/from_tapes}}
FROM ({{build_oil_production}})
