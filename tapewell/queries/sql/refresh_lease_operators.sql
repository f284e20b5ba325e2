WITH {{parts/from_tapes}}
FROM ({{build_lease_operators}})
