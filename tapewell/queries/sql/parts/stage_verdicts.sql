-- Whether the tables of each tape, and each analytics table, pass their hard checks.
SELECT {{parts/passes production_root}} AND {{parts/passes production_cycle}} AND {{parts/passes production_report}}
           AS production_tape_passes,
       {{parts/passes p4_root}} AS p4_tape_passes,
       {{parts/passes p5_organizations}} AS p5_tape_passes,
       {{parts/passes wells_root}} AND {{parts/passes wells_completion}} AND {{parts/passes wells_location}}
           AS wells_tape_passes,
       {{parts/passes oil_production}} AS oil_production_passes,
       {{parts/passes lease_operators}} AS lease_operators_passes,
       {{parts/passes wells}} AS wells_passes
