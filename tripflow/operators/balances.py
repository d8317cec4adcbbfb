"""Running balances of ledger accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.ordered import ordered_scan

ACCOUNT = ["account", "currency"]


def account_balances(entries: DataFrame) -> DataFrame:
    """Closing and lowest balance per ``account, currency`` of ``entries`` (``record, amount``).

    An account starts at 0 and its entries apply in order of ``record``; entries with one record
    number apply together. ``lowest_record`` is the first record after which the balance was at
    its lowest; the 0 at the start doesn't count. A null currency is a currency of its own.

    The running sum is taken over ranges of (account, record), so an account that holds a large
    share of the ledger is spread over many tasks.
    """
    steps = entries.groupBy(*ACCOUNT, "record").agg(F.sum("amount").alias("amount"))
    running = ordered_scan(steps, ACCOUNT, [F.col("record")], "amount", "balance")
    lowest = F.min(F.struct("balance", "record"))
    return running.groupBy(*ACCOUNT).agg(
        F.max_by("balance", "record").alias("closing_balance"),
        lowest["balance"].alias("lowest_balance"),
        lowest["record"].alias("lowest_record"),
    )
