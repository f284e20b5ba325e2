-- Neither the cuts between chunks nor the restarts may show.
{{load_production_tape}}
