"""Validation suites for each table.

Hard rules enforce what downstream steps rely on: key formats, parseable numbers, and a table's grain.
Soft rules monitor known data quality issues in the source that downstream steps can tolerate.
"""

from tapewell.formats import DECODED_SCHEMAS, LEASE_KEY, NATURAL_KEYS, codes
from tapewell.plans import analytics
from tapewell.validation.rules import (
    Suite,
    ValueRule,
    digits,
    in_range,
    in_set,
    length,
    non_negative,
    not_blank,
    not_null,
    null_rate,
    padded_digits,
    no_duplicates,
    unique,
)


def _required_rules(column: str) -> list[ValueRule]:
    return [not_null(column), not_blank(column)]


def _identifier_rules(column: str, width: int) -> list[ValueRule]:
    return [*_required_rules(column), length(column, width)]


_VOLUME_COLUMNS = ("oil_production_bbl", "casinghead_gas_mcf")
_DISTRICT_RULES = _identifier_rules("district_code", 2)
_LEASE_RULES = [*_DISTRICT_RULES, *_identifier_rules("lease_nbr", 6)]
_CYCLE_RULES = [
    *_LEASE_RULES,
    *_required_rules("rpt_cycle_key_yymm"),
    digits("rpt_cycle_key_yymm", 4),
]
_WELL_RULES = _identifier_rules("api_number", 8)
_STATE_BOUNDS_RULES = [
    in_range("latitude", codes.STATE_LATITUDES),
    in_range("longitude", codes.STATE_LONGITUDES),
]

DECODED_SUITES = {
    "production_root": Suite(
        DECODED_SCHEMAS["production_root"],
        hard=[
            *_LEASE_RULES,
            not_null("oil_code"),
            not_null("movable_balance_bbl"),
            not_null("beginning_oil_status_bbl"),
            not_null("beginning_csghd_status_mcf"),
            not_null("oldest_eom_balance_bbl"),
            unique(*NATURAL_KEYS["production_root"]),
        ],
        soft=[in_set("oil_code", codes.OIL)],
    ),
    "production_cycle": Suite(
        DECODED_SCHEMAS["production_cycle"],
        hard=[*_CYCLE_RULES, unique(*NATURAL_KEYS["production_cycle"])],
    ),
    "production_report": Suite(
        DECODED_SCHEMAS["production_report"],
        hard=[
            *_CYCLE_RULES,
            *map(not_null, _VOLUME_COLUMNS),
            unique(*NATURAL_KEYS["production_report"]),
        ],
        soft=[*map(non_negative, _VOLUME_COLUMNS)],
    ),
    "p4_root": Suite(
        DECODED_SCHEMAS["p4_root"],
        hard=[
            *_LEASE_RULES,
            not_null("oil_gas_code"),
            in_set("oil_gas_code", codes.OIL, codes.GAS),
            not_null("operator_number"),
        ],
        soft=[not_blank("operator_number"), no_duplicates(*NATURAL_KEYS["p4_root"])],
    ),
    "p5_organizations": Suite(
        DECODED_SCHEMAS["p5_organizations"],
        hard=[
            *_required_rules("operator_number"),
            *_required_rules("organization_name"),
            not_null("p5_status"),
            length("p5_status", 1),
        ],
        soft=[
            in_set(
                "p5_status", *codes.DOCUMENTED_STATUSES, *codes.UNDOCUMENTED_STATUSES
            ),
            no_duplicates(*NATURAL_KEYS["p5_organizations"]),
        ],
    ),
    "wells_root": Suite(
        DECODED_SCHEMAS["wells_root"],
        hard=[
            *_WELL_RULES,
            not_null("field_district"),
            not_null("orig_compl_year"),
            digits("orig_compl_year", 4),
            not_null("total_depth"),
            padded_digits("total_depth"),
            unique(*NATURAL_KEYS["wells_root"]),
        ],
        soft=[not_blank("field_district")],
    ),
    "wells_completion": Suite(
        DECODED_SCHEMAS["wells_completion"],
        hard=[
            *_WELL_RULES,
            *_DISTRICT_RULES,
            *_identifier_rules("lease_nbr", 5),
            not_null("oil_code"),
        ],
        soft=[in_set("oil_code", codes.OIL, codes.GAS)],
    ),
    "wells_new_location": Suite(
        DECODED_SCHEMAS["wells_new_location"],
        hard=_WELL_RULES,
        soft=_STATE_BOUNDS_RULES,
    ),
}

ANALYTICS_SUITES = {
    "oil_production": Suite(
        analytics.OIL_PRODUCTION.schema,
        hard=[
            *map(not_null, (*LEASE_KEY, "report_month", *_VOLUME_COLUMNS)),
            unique(*LEASE_KEY, "report_month"),
        ],
        soft=[*map(non_negative, _VOLUME_COLUMNS), not_null("rrc_district_id")],
    ),
    "lease_operators": Suite(
        analytics.LEASE_OPERATORS.schema,
        hard=[
            *map(not_null, (*LEASE_KEY, "lease_id", "operator_number")),
            unique(*LEASE_KEY),
        ],
        soft=[null_rate("organization_name", 0.1)],
    ),
    "wells": Suite(
        analytics.OIL_WELLS.schema,
        hard=[
            not_null("api_number"),
            not_null("lease_id"),
            in_range("total_depth_ft", codes.DEPTHS_FT),
            in_range("orig_compl_year", codes.COMPLETION_YEARS),
            unique("api_number"),
        ],
        soft=_STATE_BOUNDS_RULES,
    ),
}

SUITES = DECODED_SUITES | ANALYTICS_SUITES
