"""Fixed schemas, time constants and the description of every versioned table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import types as T

# Upper bound of an open version: validity runs until 2999-12-31 00:00:00.
END = datetime(2999, 12, 31)
# Start of the first load's versions.
FIRST_LOAD = datetime(1900, 12, 31)

MONEY = T.DecimalType(22, 4)
MONEY_2 = T.DecimalType(22, 2)
RATIO = T.DecimalType(28, 4)
TOLERANCE = T.DecimalType(3, 2)
TS = T.TimestampNTZType()


LONG, INT, STR = T.LongType(), T.IntegerType(), T.StringType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A schema of nullable fields (built without a session, so workers can import it)."""
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COMPANY = _struct(("id", LONG), ("inn", LONG), ("name", STR), ("address", STR), ("type", STR), ("update_date", TS))
LICENSES = _struct(("lic_id", LONG), ("id", LONG), ("lic_type", STR), ("update_date", TS))
CURATORS = _struct(("inn", LONG), ("curator", STR), ("department", STR), ("other_dep", STR), ("update_date", TS))
FORM_LINES = _struct(("line_id", LONG), ("line_name", STR), ("update_date", TS))
CATEGORIZATION = _struct(("inn", LONG), ("category", STR), ("dates", TS))
CREDIT_ORG = _struct(("inn", LONG))
REPORT_FORMS = _struct(("form_id", LONG), ("version", LONG))
FILINGS = _struct(
    ("id", LONG), ("form_id", LONG), ("line_id", LONG), ("value", MONEY), ("dates", TS), ("received_at", TS)
)
CLIENT_COUNTS = _struct(("inn", LONG), ("bo_du_dep", STR), ("clients", LONG), ("dates", TS), ("received_at", TS))

REPORT = _struct(
    ("trg_num", STR), ("dates", TS), ("period", STR), ("trg_dep", STR), ("department", STR), ("curator", STR),
    ("views", STR), ("inn", LONG), ("name", STR), ("sign", STR), ("category", STR), ("trg_name", STR),
    ("ed_izm", STR), ("trg_wasvalue", MONEY_2), ("trg_nowvalue", MONEY_2), ("abs_ch", MONEY_2), ("otn_ch", RATIO),
    ("diapazon", STR), ("trig", INT), ("update_date", TS),
)
REPORT_COLUMNS = [f.name for f in REPORT.fields]
CATEGORY_INTERVALS = _struct(("inn", LONG), ("category", STR), ("effective_from", TS), ("effective_to", TS))
WATERMARKS = _struct(("schema_name", STR), ("table_name", STR), ("update_date", TS))

# Input tables by name, in the positional column order their sources deliver.
INPUT_SCHEMAS: dict[str, T.StructType] = {
    "company": COMPANY,
    "licenses": LICENSES,
    "curators": CURATORS,
    "form_lines": FORM_LINES,
    "categorization": CATEGORIZATION,
    "credit_org": CREDIT_ORG,
    "report_forms": REPORT_FORMS,
    "own_funds": FILINGS,
    "min_funds": FILINGS,
    "client_counts": CLIENT_COUNTS,
}


@dataclass(frozen=True)
class Versioned:
    """A table kept as a type-2 history: its key and the columns whose change opens a version."""

    table: str
    key: str
    tracked: tuple[str, ...]
    load_col: str = "update_date"

    @property
    def watermark_name(self) -> str:
        return self.table.upper()

    @property
    def history_columns(self) -> list[str]:
        return [self.key, *self.tracked, "effective_from", "effective_to", "is_deleted"]


COMPANY_V = Versioned("company", "id", ("inn", "name", "address", "type"))
LICENSES_V = Versioned("licenses", "lic_id", ("id", "lic_type"))
CURATORS_V = Versioned("curators", "inn", ("curator", "department", "other_dep"))
FORM_LINES_V = Versioned("form_lines", "line_id", ("line_name",))
REPORT_HISTORY_V = Versioned(
    "report_history",
    "trg_num",
    tuple(c for c in REPORT_COLUMNS if c not in ("trg_num", "update_date")),
)
DIMENSIONS = (COMPANY_V, LICENSES_V, CURATORS_V, FORM_LINES_V)
