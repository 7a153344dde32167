"""Identify tickers that cannot be screened, and why. An invalid ticker never fails the run."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from valuescreen.functions.text import concat_true_names, parse_number
from valuescreen.schemas import PROFILE_FIELDS, SNAPSHOT_FIELDS

REQUIRED_QUOTE_FIELDS = (*PROFILE_FIELDS, "trailing_eps", "current_price")
STRICT_QUOTE_FIELDS = (*REQUIRED_QUOTE_FIELDS, "return_on_equity", "current_ratio")


def reject_reasons(strict: bool = False) -> Column:
    """Return the failed checks for ``quote`` and ``snapshot``, or an empty string if none fail."""
    required_fields = {
        "quote": STRICT_QUOTE_FIELDS if strict else REQUIRED_QUOTE_FIELDS,
        "snapshot": SNAPSHOT_FIELDS,
    }
    reject_conditions = {}
    for struct_name, fields in required_fields.items():
        reject_conditions[f"no_{struct_name}"] = F.isnull(struct_name)
        for field in fields:
            reject_conditions[field] = F.expr(
                f"{struct_name} IS NOT NULL AND {struct_name}.{field} IS NULL"
            )
    if strict:
        debt_ratio = parse_number(F.col("snapshot.lt_debt_eq"))
        reject_conditions["lt_debt_eq"] = F.isnotnull("snapshot") & debt_ratio.isNull()
    return concat_true_names(reject_conditions)


def is_screenable(strict: bool = False) -> Column:
    """Return whether a ticker passes all validation checks."""
    return reject_reasons(strict) == ""


def missing_quote_fields() -> Column:
    """Return the required fields that are null in a quote row, or an empty string if none are."""
    return concat_true_names({name: F.isnull(name) for name in REQUIRED_QUOTE_FIELDS})
