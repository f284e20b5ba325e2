-- District code as stored, public district id, and name.
FROM (VALUES
    ('01', '1', 'South Texas'),
    ('02', '2', 'Coastal Bend'),
    ('03', '3', 'Gulf Coast'),
    ('04', '4', 'South Texas'),
    ('05', '5', 'North-Central Texas'),
    ('06', '6', 'East Texas'),
    ('07', '6E', 'East Texas East'),
    ('08', '7B', 'Eastern Permian'),
    ('09', '7C', 'Central Permian'),
    ('10', '8', 'Permian Basin'),
    ('11', '8A', 'Northern Permian'),
    ('12', '8B', 'RESERVED'),
    ('13', '9', 'North Texas'),
    ('14', '10', 'Panhandle')
) districts(district_code, rrc_district_id, district_name)
