"""Role-based masks for protected columns.

A mask is a column expression of the value and the reader's role. The role is
passed in as a literal, so the optimizer folds the test and keeps one branch.
Masks are applied right after the scan, before any filter, join or grouping,
so later steps only ever see masked values. Stored data is never changed.
Unknown and missing (NULL) roles always get the masked branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Roles that see everything: the project's top-level role and the account administrator.
ADMIN_ROLES = ("ADMIN_ROLE", "ACCOUNTADMIN")
# Roles that see employee email and phone, and store contact numbers.
HR_ROLES = ("HR_ROLE",) + ADMIN_ROLES
# Roles that see campaign budgets.
SALES_MARKETING_ROLES = ("SALES_MARKETING_ROLE",) + ADMIN_ROLES


def role_allowed(role: str | None, allowed: tuple[str, ...]) -> Column:
    """Exact, case-sensitive membership test with no role inheritance."""
    return F.coalesce(F.lit(role).cast("string").isin(list(allowed)), F.lit(False))


def mask_email(c: Column, role: str | None, allowed=HR_ROLES) -> Column:
    """Clear for allowed roles; otherwise 'XXX@' and the part after the first '@'."""
    masked = F.concat(F.lit("XXX@"), F.split_part(c, F.lit("@"), F.lit(2)))
    return F.when(role_allowed(role, allowed), c).otherwise(masked)


def mask_phone(c: Column, role: str | None, allowed=HR_ROLES) -> Column:
    """Clear for allowed roles; otherwise 'XXX-XXX-' and the last four characters."""
    masked = F.concat(F.lit("XXX-XXX-"), F.right(c, F.lit(4)))
    return F.when(role_allowed(role, allowed), c).otherwise(masked)


def mask_budget(c: Column, role: str | None, allowed=SALES_MARKETING_ROLES) -> Column:
    """Clear for allowed roles; NULL for everyone else."""
    return F.when(role_allowed(role, allowed), c)
