"""Column expressions for account codes, which are strings but are also compared numerically."""

from pyspark.sql import Column
from pyspark.sql.functions import substring, when


def account_group(account: Column | str, length: int) -> Column:
    """Return the ancestor account code of the given length, or the full code if it is shorter."""
    return substring(account, 1, length)


def account_number(account: Column) -> Column:
    """Cast an account code to long; null unless it is all ASCII digits and fits in 64 bits."""
    return when(account.rlike(r"^[0-9]+\z"), account.try_cast("long"))
