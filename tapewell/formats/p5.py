"""P-5 tape format: organizations by operator number. Single-letter segment keys include a trailing space."""

from tapewell.formats.layout import Layout, Segment, TapeFormat, Text
from tapewell.formats.shapes import CODED_AMOUNT, auxiliary_segment, remark_layout

RECORD_LENGTH = 350
_REMARK_LAYOUT = remark_layout(RECORD_LENGTH)

ORGANIZATION = Segment(
    "A ",
    "Organization",
    table="p5_organizations",
    identity=("operator_number",),
    fields=(
        Text("operator_number", 2, 8),
        Text("organization_name", 8, 40, stripped=True),
        Text("p5_status", 41, 42),
    ),
)

ORGANIZATION_DETAILS = ORGANIZATION.extended(
    Text("organization_code", 44, 45),
    Text("mail_city", 132, 145, stripped=True),
    Text("mail_state", 145, 147),
    Text("mail_zip", 147, 152),
    Text("date_built", 242, 250),
    Text("date_inactive", 250, 258),
)

BUILT_YEAR = Text("built_year", 242, 246)

_OFFICER_LAYOUT = Layout(
    "officer",
    (Text("name", 2, 34, stripped=True), Text("title", 34, 66, stripped=True)),
)

P5 = TapeFormat(
    "p5",
    RECORD_LENGTH,
    root_key="A ",
    segments=(
        auxiliary_segment("1T", "Code table entry", None, CODED_AMOUNT, _REMARK_LAYOUT),
        ORGANIZATION,
        auxiliary_segment("F ", "Specialty", "A ", CODED_AMOUNT),
        auxiliary_segment("H ", "District address of a specialty", "F ", CODED_AMOUNT),
        auxiliary_segment("J ", "Field of a district address", "H ", CODED_AMOUNT),
        auxiliary_segment("K ", "Officer or agent", "A ", _OFFICER_LAYOUT),
        auxiliary_segment("P ", "Remark", "A ", _REMARK_LAYOUT),
        auxiliary_segment("R ", "Restricted activity", "A ", CODED_AMOUNT),
        auxiliary_segment("U ", "Activity", "A ", CODED_AMOUNT),
    ),
)
