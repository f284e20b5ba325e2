"""Well bore tape format. Every non-root segment is a direct child of the well bore segment."""

from tapewell.formats.layout import Segment, TapeFormat, Text, ZonedDecimal
from tapewell.formats.shapes import CODED_AMOUNT, auxiliary_segment, remark_layout

RECORD_LENGTH = 247
PLUGGING_KEYS = ("14", "15", "16", "17", "18", "19")
_REMARK_LAYOUT = remark_layout(RECORD_LENGTH)

WELL_BORE = Segment(
    "01",
    "Well bore",
    table="wells_root",
    identity=("api_number",),
    fields=(
        Text("api_number", 2, 10),
        Text("field_district", 14, 16),
        Text("res_cnty_code", 16, 19),
        Text("orig_compl_year", 20, 24),
        Text("orig_compl_month", 24, 26),
        Text("orig_compl_day", 26, 28),
        Text("total_depth", 28, 33),
        Text("plug_flag", 90, 91),
        Text("water_land_code", 131, 132),
    ),
)

RENUMBERED_WELL_BORE = WELL_BORE.extended(Text("correct_api_number", 56, 64))

COMPLETION = Segment(
    "02",
    "Completion",
    parent="01",
    table="wells_completion",
    fields=(
        Text("oil_code", 2, 3),
        Text("district_code", 3, 5),
        Text("lease_nbr", 5, 10),
        Text("well_nbr", 10, 16),
        Text("active_inactive_code", 45, 46),
    ),
)

LOCATION = Segment(
    "13",
    "Surface location",
    parent="01",
    table="wells_new_location",
    fields=(
        Text("loc_county", 2, 5),
        ZonedDecimal("latitude", 132, 142, scale=7),
        ZonedDecimal("longitude", 142, 152, scale=7, negated=True),
    ),
)

WELLS = TapeFormat(
    "wells",
    RECORD_LENGTH,
    root_key="01",
    segments=(
        WELL_BORE,
        COMPLETION,
        auxiliary_segment("03", "Filing of technical data", "01", CODED_AMOUNT),
        auxiliary_segment("04", "Remark", "01", _REMARK_LAYOUT),
        auxiliary_segment("05", "Tubing", "01", CODED_AMOUNT),
        auxiliary_segment("06", "Casing", "01", CODED_AMOUNT),
        auxiliary_segment("07", "Perforation", "01", CODED_AMOUNT),
        auxiliary_segment("08", "Liner", "01", CODED_AMOUNT),
        auxiliary_segment("09", "Formation", "01", CODED_AMOUNT),
        auxiliary_segment("10", "Cement squeeze", "01", CODED_AMOUNT),
        auxiliary_segment("11", "Fresh water protection", "01", CODED_AMOUNT),
        auxiliary_segment("12", "Legacy location", "01", CODED_AMOUNT),
        LOCATION,
        auxiliary_segment("14", "Plugging", "01", CODED_AMOUNT),
        auxiliary_segment("15", "Plugging remark", "01", _REMARK_LAYOUT),
        auxiliary_segment("16", "Plug set", "01", CODED_AMOUNT),
        auxiliary_segment("17", "Casing and tubing at plugging", "01", CODED_AMOUNT),
        auxiliary_segment("18", "Perforation at plugging", "01", CODED_AMOUNT),
        auxiliary_segment("19", "Names at plugging", "01", CODED_AMOUNT),
        auxiliary_segment("20", "Drilling permit", "01", CODED_AMOUNT),
        auxiliary_segment("21", "Well identifier", "01", CODED_AMOUNT),
        auxiliary_segment("22", "Plugging extension", "01", CODED_AMOUNT),
        auxiliary_segment("23", "Inactive well test", "01", CODED_AMOUNT),
        auxiliary_segment("24", "Inactive well test remark", "01", _REMARK_LAYOUT),
        auxiliary_segment("25", "Two-year inactivity program", "01", CODED_AMOUNT),
        auxiliary_segment("26", "Status of a drilling permit", "01", CODED_AMOUNT),
        auxiliary_segment("27", "Surface equipment removal", "01", CODED_AMOUNT),
        auxiliary_segment("28", "Plugging extension remark", "01", _REMARK_LAYOUT),
    ),
)
