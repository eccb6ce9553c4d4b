"""Column types of uploaded CSV logs, inferred from their values.

Uploads name their columns but not their types, and one upload may hold text
where all others hold numbers.  Every log therefore votes with the narrowest
type its own values have, the votes are added up per column name, and the
values that do not have the winning type are kept apart.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltline.functions.text import strip
from voltline.operators.can import parse_log_time
from voltline.operators.evaluate import compute_once

#: From the narrowest on.  Every bigint is also a double, and everything is a string.
TYPES = ("bigint", "double", "timestamp", "string")
_WHOLE = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def field_value(field: Column) -> Column:
    """A field without surrounding white space; null if it is missing, empty or ``NaT``."""
    text = strip(field)
    return F.when(~text.isin("", "NaT"), text)


def typed(value: Column, type_name: str) -> Column:
    """The value as ``type_name``, null if it does not have that type."""
    if type_name == "timestamp":
        return parse_log_time(value)
    if type_name == "string":
        return value
    return F.when(value.rlike(_WHOLE if type_name == "bigint" else _NUMBER), value.try_cast(type_name))


def data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every non-empty line after its log's header: ``log_id, line_no, names, fields``; refused logs are included."""
    body = lines.where(F.col("line") != "").join(headers.select("log_id", "header_no", F.col("clean_names").alias("names")), "log_id")
    return body.where("line_no > header_no").select("log_id", "line_no", "names", F.split("line", ",", -1).alias("fields"))


def column_types(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per log and header field with its own type, the usual type of that name and the number of misfits.

    A log's counts are combined before the shuffle, so a long log is no
    burden to one task.
    """
    columns = headers.select("log_id", F.posexplode("clean_names").alias("position", "name"))
    cells = rows.select("log_id", F.posexplode(F.slice("fields", 1, F.size("names"))).alias("position", "field"))
    cells = compute_once(cells, {"value": field_value(F.col("field"))}, drop=("field",)).where("value IS NOT NULL")
    fits = [F.count(typed(F.col("value"), t)).alias(t) for t in TYPES]
    counts = cells.groupBy("log_id", "position").agg(*fits)
    columns = columns.join(counts, ["log_id", "position"], "left").fillna(0, list(TYPES))
    own = F.when(F.col("string") == 0, None)
    for t in TYPES:
        own = own.when(F.col(t) == F.col("string"), t)
    columns = columns.withColumn("type", own)
    votes = columns.where("type IS NOT NULL").groupBy("name", "type").count()
    rank = F.array_position(F.array(*map(F.lit, TYPES)), F.col("type"))
    usual = votes.groupBy("name").agg(F.max_by("type", F.struct("count", rank)).alias("usual_type"))
    fitting = F.coalesce(*[F.when(F.col("usual_type") == t, F.col(t)) for t in TYPES], F.col("string"))
    return columns.join(usual, "name", "left").select(
        "log_id", "position", "name", "type", F.col("string").alias("n_values"), "usual_type", (F.col("string") - fitting).alias("n_misfits")
    )


def table_names(names: list[str]) -> dict[str, str]:
    """A table column for every header name; names that differ only in case or punctuation get a number."""
    found: dict[str, str] = {}
    taken = {"log_id", "line_no", "misfits", "others"}
    for name in sorted(names):
        column = base = re.sub("[^a-z0-9]", "_", name.lower()) or "unnamed"
        number = 2
        while column in taken:
            column, number = f"{base}_{number}", number + 1
        taken.add(column)
        found[name] = column
    return found


def typed_rows(rows: DataFrame, usual: dict[str, str]) -> DataFrame:
    """Every data line with a typed column for each name in ``usual``, its ``misfits`` and ``others``.

    ``usual`` gives the type per name.  A value without that type is null in
    its column and listed in ``misfits`` with its ``name`` and raw ``text``.  If a
    header repeats a name, its first field counts.  Fields with any other name
    are listed in ``others`` in the same way.
    """
    named = F.arrays_zip(F.col("names").alias("name"), F.slice("fields", 1, F.size("names")).alias("text"))
    others = F.filter(named, lambda f: ~f["name"].isin(*usual) & f["text"].isNotNull())
    rows = compute_once(rows, {"others": others})
    columns = table_names(list(usual))
    at = lambda name: F.array_position("names", F.lit(name)).cast("int")
    raw = lambda name: F.when(at(name) > 0, F.try_element_at("fields", F.greatest(at(name), F.lit(1))))
    rows = compute_once(rows, {f"_{c}": raw(n) for n, c in columns.items()}, drop=("names", "fields"))
    rows = compute_once(rows, {c: typed(field_value(F.col(f"_{c}")), usual[n]) for n, c in columns.items()})
    misfits = [
        F.when(field_value(F.col(f"_{c}")).isNotNull() & F.col(c).isNull(), F.struct(F.lit(n).alias("name"), F.col(f"_{c}").alias("text")))
        for n, c in columns.items()
    ]
    return rows.select("log_id", "line_no", *columns.values(), F.array_compact(F.array(*misfits)).alias("misfits"), "others")
