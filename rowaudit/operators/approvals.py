"""Who approved what: timesheets against the periods in which an employee held a supervisor id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowaudit.functions.columns import iso_date
from rowaudit.operators.joins import HOT_KEY_ROWS, hot_keys, salted_join


def held_on_day(rows: DataFrame, holders: DataFrame, keys: Sequence[str], day: str,
                valid_from: str = "valid_from", valid_to: str = "valid_to",
                hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Rows for which ``holders`` has an entry with the same ``keys`` in force on the row's ``day``.

    Both end days count and a NULL ``valid_to`` is open. ``day`` is ISO date text; rows with
    another text or a NULL key match nothing. Several matching entries keep the row once: this is
    a semi-join on all keys together, with the period as a further condition. A key held by many
    rows is spread over many tasks.
    """
    known = lambda df: df.dropna(subset=list(keys))
    when = iso_date(day)
    keyed = known(rows).withColumns({"__key": F.struct(*keys), "__day": when}).where(F.col("__day").isNotNull())
    periods = known(holders).select(F.struct(*keys).alias("__holder"), F.col(valid_from).alias("__from"),
                                    F.col(valid_to).alias("__to"))
    in_force = (F.col("__day") >= F.col("__from")) & (F.col("__to").isNull() | (F.col("__day") <= F.col("__to")))
    found = salted_join(keyed, periods, "__key", "__holder", "left_semi", hot_keys(keyed, "__key", hot_rows), also=in_force)
    return found.drop("__key", "__day")
