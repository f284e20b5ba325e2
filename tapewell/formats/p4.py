"""P-4 tape format: the operator and filing history of each oil lease and gas well."""

from tapewell.formats.layout import DateField, Layout, Segment, TapeFormat, Text
from tapewell.formats.shapes import CODED_AMOUNT, auxiliary_segment, remark_layout

RECORD_LENGTH = 92
_REMARK_LAYOUT = remark_layout(RECORD_LENGTH)

OPERATED_LEASE = Segment(
    "01",
    "Oil lease or gas well",
    table="p4_root",
    identity=("oil_gas_code", "district_code", "lease_nbr"),
    fields=(
        Text("oil_gas_code", 2, 3),
        Text("district_code", 3, 5),
        Text("lease_nbr", 5, 11),
        Text("operator_number", 20, 26),
    ),
)

_FILING_FIELDS = (
    Text("code", 2, 18, stripped=True),
    DateField("effective_date", 18, 26),
    Text("operator_number", 26, 32),
)
FILING = auxiliary_segment("02", "Filing", "01", Layout("filing", _FILING_FIELDS))
EFFECTIVE_YEAR = Text("effective_year", 18, 22)

LEASE_NAME = auxiliary_segment(
    "07",
    "Lease name",
    "01",
    CODED_AMOUNT,
    Layout("lease_name", (Text("name", 2, 34, stripped=True),)),
)

P4 = TapeFormat(
    "p4",
    RECORD_LENGTH,
    root_key="01",
    segments=(
        OPERATED_LEASE,
        FILING,
        auxiliary_segment("03", "Gatherer, purchaser or nominator", "02", CODED_AMOUNT),
        auxiliary_segment("04", "Filing remark", "01", _REMARK_LAYOUT),
        auxiliary_segment("05", "Link to another lease", "01", CODED_AMOUNT),
        auxiliary_segment("06", "Restriction", "01", CODED_AMOUNT),
        LEASE_NAME,
        auxiliary_segment("08", "Lease remark", "07", _REMARK_LAYOUT),
        auxiliary_segment("09", "Severance", "01", CODED_AMOUNT),
        auxiliary_segment("10", "Severance remark", "09", _REMARK_LAYOUT),
        auxiliary_segment("11", "Gas schedule", "01", CODED_AMOUNT),
        auxiliary_segment("12", "Gas schedule month", "11", CODED_AMOUNT),
        auxiliary_segment("13", "Gas schedule problem", "11", CODED_AMOUNT),
        auxiliary_segment("14", "Letter on a gas problem", "13", CODED_AMOUNT),
        auxiliary_segment("15", "Oil schedule", "01", CODED_AMOUNT),
        auxiliary_segment("16", "Oil schedule month", "15", CODED_AMOUNT),
        auxiliary_segment("17", "Oil schedule problem", "15", CODED_AMOUNT),
        auxiliary_segment("18", "Letter on an oil problem", "17", CODED_AMOUNT),
        auxiliary_segment("19", "Yates field unit", "01", CODED_AMOUNT),
        auxiliary_segment("20", "Scheduled unit", "01", CODED_AMOUNT),
        auxiliary_segment("21", "Unit month", "20", CODED_AMOUNT),
        auxiliary_segment("22", "Superseded unit allowable", "20", CODED_AMOUNT),
        auxiliary_segment("23", "Unit remark", "20", _REMARK_LAYOUT),
        auxiliary_segment("24", "Exception", "01", CODED_AMOUNT),
        auxiliary_segment("25", "Link to a commingling permit", "01", CODED_AMOUNT),
        auxiliary_segment("26", "Commingling exception date", "01", CODED_AMOUNT),
        auxiliary_segment("27", "Filing fee", "01", CODED_AMOUNT),
        auxiliary_segment("28", "Check for a filing fee", "27", CODED_AMOUNT),
        auxiliary_segment("29", "Severance fee", "01", CODED_AMOUNT),
        auxiliary_segment("30", "Payment of a severance fee", "01", CODED_AMOUNT),
    ),
)
