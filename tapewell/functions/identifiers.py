"""Join keys and identifiers shared across the four source systems."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LEASE_NUMBER_WIDTH = 6
STATE_FIPS = "48"


def lease_id(
    district_code: Column | str = "district_code", lease_nbr: Column | str = "lease_nbr"
) -> Column:
    """Build a composite lease key, since lease numbers are unique only within a district."""
    return F.concat(district_code, F.lit("-"), lease_nbr)


def pad_lease_number(lease_nbr: Column | str = "lease_nbr") -> Column:
    """Zero-pad the five-character lease number in well records to the six characters used elsewhere."""
    return F.lpad(lease_nbr, LEASE_NUMBER_WIDTH, "0")


def county_fips(county_code: Column | str = "county_code") -> Column:
    """Build the full county FIPS code that mapping tools expect."""
    return F.concat(F.lit(STATE_FIPS), county_code)
