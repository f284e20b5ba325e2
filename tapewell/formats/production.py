"""Production tape format: leases, their monthly reporting cycles, and the filings for each cycle."""

from tapewell.formats.layout import PackedDecimal, Segment, TapeFormat, Text
from tapewell.formats.shapes import CODED_AMOUNT, auxiliary_segment, remark_layout

RECORD_LENGTH = 102
_REMARK_LAYOUT = remark_layout(RECORD_LENGTH)

LEASE = Segment(
    "01",
    "Lease",
    table="production_root",
    identity=("district_code", "lease_nbr"),
    fields=(
        Text("oil_code", 2, 3),
        Text("district_code", 3, 5),
        Text("lease_nbr", 5, 11),
        PackedDecimal("movable_balance_bbl", 11, 16),
        PackedDecimal("beginning_oil_status_bbl", 16, 21),
        PackedDecimal("beginning_csghd_status_mcf", 21, 26),
        PackedDecimal("oldest_eom_balance_bbl", 26, 31),
    ),
)

CYCLE = Segment(
    "02",
    "Monthly cycle",
    parent="01",
    table="production_cycle",
    identity=("rpt_cycle_key_yymm",),
    fields=(
        Text("rpt_cycle_key_yymm", 2, 6),
        PackedDecimal("daily_oil_prorated_allow", 6, 11),
        PackedDecimal("daily_oil_exempt_allow", 11, 16),
        PackedDecimal("daily_csh_prorated_allow", 16, 21),
        PackedDecimal("daily_csh_exempt_allow", 21, 26),
        PackedDecimal("oil_allowable_cycle_bbls", 26, 31),
        PackedDecimal("csh_limit_cycle_mcf", 31, 36),
        PackedDecimal("oil_ending_balance_bbl", 52, 57),
        PackedDecimal("present_oil_status_bbl", 57, 62),
        PackedDecimal("present_csghd_status_mcf", 62, 67),
    ),
)

REPORT = Segment(
    "03",
    "Production report",
    parent="02",
    table="production_report",
    fields=(
        Text("corrected_report_flag", 2, 3),
        PackedDecimal("oil_production_bbl", 6, 11),
        PackedDecimal("casinghead_gas_mcf", 11, 16),
        PackedDecimal("casinghead_gas_lift_mcf", 16, 21),
        Text("batch_number", 21, 24),
        Text("item_number", 24, 28),
        Text("posting_year", 28, 32),
        Text("posting_month", 32, 34),
        Text("posting_day", 34, 36),
        Text("filed_by_edi_flag", 36, 37),
    ),
)

OIL_DISPOSITION = auxiliary_segment("05", "Oil disposition", "02", CODED_AMOUNT)

PREVIOUS_REPORT = Segment(
    "07",
    "Superseded report",
    parent="02",
    table="prev_production",
    fields=(
        Text("prev_posting_year", 2, 6),
        Text("prev_posting_month", 6, 8),
        Text("prev_posting_day", 8, 10),
        Text("prev_batch_number", 10, 13),
        Text("prev_item_number", 13, 17),
        Text("prev_changed_flag", 17, 18),
        Text("prev_filed_by_edi_flag", 18, 19),
    ),
)

PRODUCTION = TapeFormat(
    "production",
    RECORD_LENGTH,
    root_key="01",
    segments=(
        LEASE,
        CYCLE,
        REPORT,
        auxiliary_segment("04", "Cleared discrepancy", "02", CODED_AMOUNT),
        OIL_DISPOSITION,
        auxiliary_segment("06", "Casinghead gas disposition", "02", CODED_AMOUNT),
        PREVIOUS_REPORT,
        auxiliary_segment("08", "Commingling permit", "02", CODED_AMOUNT),
        auxiliary_segment("09", "Commingled production", "08", CODED_AMOUNT),
        auxiliary_segment("10", "Commingled oil disposition", "08", CODED_AMOUNT),
        auxiliary_segment("11", "Oldest commingled stock", "08", CODED_AMOUNT),
        auxiliary_segment("12", "Superseded commingling report", "08", CODED_AMOUNT),
        auxiliary_segment("13", "Superseded allowable", "02", CODED_AMOUNT),
        auxiliary_segment("22", "Lease remark", "01", _REMARK_LAYOUT),
        auxiliary_segment("23", "Disposition remark", "22", _REMARK_LAYOUT),
        auxiliary_segment("24", "Commingling remark", "22", _REMARK_LAYOUT),
    ),
)
