WITH {{parts/from_tapes}}
FROM ({{build_wells}})
