"""The regulator's reference codes and plausible value ranges."""

# Stored district code, public district id, and dashboard display name.
DISTRICTS = (
    ("01", "1", "South Texas"),
    ("02", "2", "Coastal Bend"),
    ("03", "3", "Gulf Coast"),
    ("04", "4", "South Texas"),
    ("05", "5", "North-Central Texas"),
    ("06", "6", "East Texas"),
    ("07", "6E", "East Texas East"),
    ("08", "7B", "Eastern Permian"),
    ("09", "7C", "Central Permian"),
    ("10", "8", "Permian Basin"),
    ("11", "8A", "Northern Permian"),
    ("12", "8B", "RESERVED"),
    ("13", "9", "North Texas"),
    ("14", "10", "Panhandle"),
)
DISTRICT_CODES = tuple(code for code, _, _ in DISTRICTS)

OIL, GAS = "O", "G"
YES, NO = "Y", "N"
ACTIVE = "A"

# Organization status: active, inactive, delinquent, see remarks. Undocumented codes also occur in the data.
DOCUMENTED_STATUSES = ("A", "I", "D", "S")
UNDOCUMENTED_STATUSES = ("X", "H", "R")

# Well location type: inland water, bay, offshore, land.
WATER_LAND_CODES = ("I", "B", "O", "L")

# Range bounds are inclusive.
COMPLETION_YEARS = (1900, 2026)
DEPTHS_FT = (1, 40_000)
STATE_LATITUDES = (25.86, 36.50)
STATE_LONGITUDES = (-106.54, -93.53)

# The state's bounding box plus a margin, for profiling raw coordinates.
ROUGH_LATITUDES = (25.8, 36.6)
ROUGH_LONGITUDES = (-106.7, -93.4)
