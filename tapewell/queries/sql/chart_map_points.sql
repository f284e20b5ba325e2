SELECT api_number, lease_id, latitude, longitude, lat_long, is_plugged FROM ({{view_wells}}) WHERE lat_long IS NOT NULL
