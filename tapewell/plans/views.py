"""The four dashboard views.

Each view is a Spark SQL template with table placeholders. The same template runs on DataFrames and is saved
in the warehouse, which keeps the two in sync. All lookups are outer joins, so rows with an unknown operator,
county or district are kept with nulls. Only the 14-row district lookup is broadcast.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame

from tapewell.functions.identifiers import STATE_FIPS
from tapewell.operators.joins import (
    KEY_HASH_BUCKETS,
    MIN_ROWS_PER_PIECE,
    SPLITS_PER_TABLE,
    salted_join,
)
from tapewell.plans.districts import DISTRICT_TABLE, districts


@dataclass(frozen=True)
class View:
    """A named query over `source_table`, with a `{table}` placeholder for each table it reads."""

    name: str
    source_table: str
    query: str

    @property
    def sql(self) -> str:
        """The SQL template to save in the warehouse, with table placeholders unresolved."""
        return self.query

    @property
    def tables(self) -> list[str]:
        return _referenced_tables(self.sql)

    def over(self, **tables: DataFrame) -> DataFrame:
        """Run the view's query against the given DataFrames. The district lookup is optional."""
        return _run_query(self.query, tables)


@dataclass(frozen=True)
class RowLevelView(View):
    """A view whose query reads `{leased}`, the left join of `facts` and `leases` on `lease_id`.

    The facts can be heavily skewed toward one lease, even through exact duplicates, so the join is salted: by
    `salted_join` for DataFrames, and by equivalent SQL in the warehouse. Stored rows are read in a
    deterministic order, so the SQL version derives the salt from the row ID.
    """

    facts: str
    leases: str
    order: str | None = None

    @property
    def sql(self) -> str:
        bucket_expr = f"pmod(xxhash64(lease_id), {KEY_HASH_BUCKETS})"
        salted_join_sql = f"""(
            WITH fact AS ({self.facts}),
            sizes AS (SELECT {bucket_expr} AS slot, count(*) AS size FROM fact GROUP BY ALL),
            cuts AS (
                SELECT slot, ceil(size / greatest(sum(size) OVER () / {SPLITS_PER_TABLE}, {MIN_ROWS_PER_PIECE})) AS n
                FROM sizes
            ),
            hot AS (SELECT * FROM cuts WHERE n > 1),
            cut AS (
                SELECT /*+ BROADCAST(hot) */ fact.*, pmod(hash(monotonically_increasing_id()), nvl(n, 1)) AS salt
                FROM fact LEFT JOIN hot ON {bucket_expr} = slot
            ),
            repeated AS (
                SELECT /*+ BROADCAST(hot) */ lease.*, explode(sequence(0L, nvl(n, 1) - 1)) AS salt
                FROM ({self.leases}) AS lease LEFT JOIN hot ON {bucket_expr} = slot
            )
            SELECT * EXCEPT (salt) FROM cut LEFT JOIN repeated USING (lease_id, salt)
        )"""
        return self._ordered.replace("{leased}", salted_join_sql)

    def over(self, **tables: DataFrame) -> DataFrame:
        joined = salted_join(
            _run_query(self.facts, tables),
            _run_query(self.leases, tables),
            ["lease_id"],
            "left",
        )
        return _run_query(self._ordered, tables | {"leased": joined})

    @property
    def _ordered(self) -> str:
        """The query with its ORDER BY, if any. The partition ID breaks ties so tied rows don't all go to one task."""
        return self.query + (
            f"ORDER BY {self.order}, spark_partition_id()" if self.order else ""
        )


def _referenced_tables(query: str) -> list[str]:
    return list(
        dict.fromkeys(name for _, name, _, _ in Formatter().parse(query) if name)
    )


def _run_query(query: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    table_names = _referenced_tables(query)
    if DISTRICT_TABLE in table_names:
        tables = {DISTRICT_TABLE: districts(spark), **tables}
    return spark.sql(query, **{name: tables[name] for name in table_names})


# Coordinates formatted for mapping tools, such as '31,-101.25': no scientific notation or trailing zeros.
LAT_LONG = "format_number(round(latitude, 7), '0.#######') || ',' || format_number(round(longitude, 7), '0.#######')"

# Taking the min of this struct deduplicates to one operator per lease, which prevents join fan-out.
_OPERATOR = "struct(operator_number, organization_name IS NULL AS is_nameless, organization_name)"

# Operator and county per lease, aggregated in one shuffle so that a view needs only one join.
# A lease with wells in several counties is assigned the lowest county code.
_LEASE_DIRECTORY = f"""
    SELECT lease_id, min(operator) AS operator, min(county_code) AS county_code
    FROM (
        SELECT lease_id, {_OPERATOR} AS operator, NULL AS county_code FROM {{lease_operators}}
        UNION ALL
        SELECT lease_id, NULL, county_code FROM {{wells}}
    )
    GROUP BY lease_id
"""

VIOLATIONS = RowLevelView(
    "oil_production_violations_view",
    "oil_production",
    facts="""
    SELECT district_code || '-' || lease_nbr AS lease_id, rrc_district_id, report_month,
           oil_production_bbl, oil_allowable_cycle_bbls, present_oil_status_bbl AS cumulative_overproduction_bbl
    FROM {oil_production}
    WHERE present_oil_status_bbl > 0
    """,
    leases=_LEASE_DIRECTORY,
    query=f"""
    SELECT /*+ BROADCAST(district) */
           lease_id, rrc_district_id, district_name, operator.operator_number, operator.organization_name,
           county_code, '{STATE_FIPS}' || county_code AS county_fips,
           report_month, oil_production_bbl, oil_allowable_cycle_bbls, cumulative_overproduction_bbl,
           try_divide(oil_production_bbl, oil_allowable_cycle_bbls) AS allowable_utilization_ratio
    FROM {{leased}}
    LEFT JOIN {{rrc_districts}} AS district USING (rrc_district_id)
    """,
    order="cumulative_overproduction_bbl DESC, lease_id, report_month",
)

TOTAL_BY_LEASE = View(
    "total_oil_production_by_lease_id_view",
    "oil_production",
    f"""
    WITH totals AS (
        SELECT district_code || '-' || lease_nbr AS lease_id, district_code,
               sum(oil_production_bbl) AS total_oil_production_bbl
        FROM {{oil_production}}
        GROUP BY district_code, lease_nbr
    ),
    lease AS ({_LEASE_DIRECTORY})
    SELECT /*+ BROADCAST(district) */
           lease_id, district_code, district_name,
           operator.operator_number, operator.organization_name,
           county_code, '{STATE_FIPS}' || county_code AS county_fips, total_oil_production_bbl
    FROM totals
    LEFT JOIN lease USING (lease_id)
    LEFT JOIN {{rrc_districts}} AS district USING (district_code)
    ORDER BY lease_id, district_code
    """,
)

TOTAL_BY_MONTH_AND_DISTRICT = View(
    "total_oil_production_by_month_and_district_code_view",
    "oil_production",
    """
    WITH totals AS (
        SELECT report_month, district_code, sum(oil_production_bbl) AS total_oil_production_bbl
        FROM {oil_production}
        GROUP BY report_month, district_code
    )
    SELECT /*+ BROADCAST(district) */
           report_month, district_code, district_name, total_oil_production_bbl
    FROM totals
    LEFT JOIN {rrc_districts} AS district USING (district_code)
    ORDER BY report_month, district_code
    """,
)

WELL_DETAILS = RowLevelView(
    "wells_view",
    "wells",
    facts="SELECT * FROM {wells}",
    leases=f"SELECT lease_id, min({_OPERATOR}) AS operator FROM {{lease_operators}} GROUP BY lease_id",
    query=f"""
    SELECT /*+ BROADCAST(district) */
           api_number, lease_id, district_code, district_name,
           operator.operator_number, operator.organization_name, well_nbr,
           county_code, '{STATE_FIPS}' || county_code AS county_fips,
           latitude, longitude, {LAT_LONG} AS lat_long,
           orig_compl_year, total_depth_ft, is_active, is_plugged, water_land_code
    FROM {{leased}}
    LEFT JOIN {{rrc_districts}} AS district USING (district_code)
    """,
)

VIEWS = {
    view.name: view
    for view in (VIOLATIONS, TOTAL_BY_LEASE, TOTAL_BY_MONTH_AND_DISTRICT, WELL_DETAILS)
}
