-- Common table expressions that put the tapes' contents in the place of the decoded tables.
production_root AS ({{tape_production_roots}}),
production_cycle AS ({{tape_production_cycles}}),
production_report AS ({{load_production_tape}}),
p4_root AS ({{load_p4_tape}}),
p5_organizations AS ({{load_p5_tape}}),
wells_root AS ({{tape_well_roots}}),
wells_completion AS ({{load_wells_tape}}),
wells_new_location AS ({{tape_well_locations}})
