"""Reading the device's ticket time text and deriving calendar parts.

Ticket devices send the time as text. Three layouts are accepted:
``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-ddTHH:mm:ss`` and ``yyyy-MM-dd`` (midnight),
all in UTC. Anything else, or a layout that names no real date and time such as
``2023-02-30``, gives no event time.

The text is matched once against a fixed-width pattern and its digits are cut
out by position, so the calendar parts come straight from the text. They never
depend on the session time zone, and the event time is built as seconds since
the UTC epoch.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketflow.functions.sqltext import sql_string

# Accepted ticket time layouts: yyyy-MM-dd, optionally followed by " HH:mm:ss"
# or "THH:mm:ss".
TICKET_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?\z"

# English three-letter month names, January first.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# English three-letter weekday names, Monday first (ISO numbering 1-7).
WEEKDAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def name_of(names: list[str], number: Column) -> Column:
    """The 1-based ``number``-th name, null for a null number."""
    return F.when(number.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), number))


@dataclass(frozen=True)
class EventTime:
    """Columns derived from one ticket time text.

    ``ts`` is the UTC instant; the integer parts are null exactly when ``ts``
    is null.
    """

    ts: Column
    year: Column
    month: Column
    day: Column
    hour: Column

    @property
    def date(self) -> Column:
        return F.make_date(self.year, self.month, self.day)

    @property
    def year_month(self) -> Column:
        """Year followed by the unpadded month: March 2022 is ``20223``."""
        return F.concat(self.year.cast("string"), self.month.cast("string"))

    @property
    def month_name(self) -> Column:
        return name_of(MONTH_NAMES, self.month)

    @property
    def weekday_num(self) -> Column:
        """ISO weekday, 1 for Monday to 7 for Sunday."""
        return ((F.dayofweek(self.date) + 5) % 7 + 1).cast("int")

    @property
    def weekday_name(self) -> Column:
        return name_of(WEEKDAY_NAMES, self.weekday_num)

    @property
    def month_index(self) -> Column:
        """Months since January of year 0; consecutive months differ by one."""
        return self.year * 12 + self.month - 1


def _parse_sql(text: str, layout: str | None = None, valid: str | None = None) -> dict[str, str]:
    """Spark SQL expressions for the event time and its parts, from one text column.

    The text must match a layout exactly; the date and clock fields are then
    checked with integer arithmetic (month 1-12, day within the month, leap
    years, hour below 24, minute and second below 60). The fields are read
    only where the layout test passed, so every cast sees digits and none can
    fail. ``layout`` and ``valid`` may name columns that already hold the
    layout test and the full check. The expressions are SQL text so that
    building them costs one call into the JVM rather than one per function.
    """
    t = f"`{text}`"
    ok = layout if layout is not None else f"{t} RLIKE {sql_string(TICKET_TIME_PATTERN)}"

    def num(start: int, length: int) -> str:
        return f"CAST(substring({t}, {start}, {length}) AS INT)"

    y, mo, d = num(1, 4), num(6, 2), num(9, 2)
    clock = f"length({t}) = 19"
    h, mi, sec = (f"(CASE WHEN {clock} THEN {num(a, 2)} ELSE 0 END)" for a in (12, 15, 18))
    leap = f"(({y} % 4 = 0 AND {y} % 100 <> 0) OR {y} % 400 = 0)"
    days = f"(CASE WHEN {mo} = 2 THEN (CASE WHEN {leap} THEN 29 ELSE 28 END) WHEN {mo} IN (4, 6, 9, 11) THEN 30 ELSE 31 END)"
    fields = f"{mo} BETWEEN 1 AND 12 AND {d} >= 1 AND {d} <= {days} AND {h} < 24 AND {mi} < 60 AND {sec} < 60"
    check = f"(CASE WHEN {ok} THEN ({fields}) ELSE false END)"
    v = valid if valid is not None else check
    seconds = f"CAST(unix_date(make_date({y}, {mo}, {d})) AS BIGINT) * 86400 + {h} * 3600 + {mi} * 60 + {sec}"
    return {
        "valid": check,
        "ts": f"CASE WHEN {v} THEN timestamp_seconds({seconds}) END",
        "year": f"CASE WHEN {v} THEN {y} END",
        "month": f"CASE WHEN {v} THEN {mo} END",
        "day": f"CASE WHEN {v} THEN {d} END",
        "hour": f"CASE WHEN {v} THEN {h} END",
    }


def event_time_parts(text: str = "ticket_time", layout: str | None = None) -> EventTime:
    """Parse ticket time text into a UTC event time and its calendar parts.

    ``layout`` may name a boolean column that already holds the layout test.
    """
    sql = _parse_sql(text, layout)
    return EventTime(**{k: F.expr(v) for k, v in sql.items() if k != "valid"})


EVENT_COLUMNS = ["event_time", "event_year", "event_month", "event_day", "event_hour"]


def with_event_fields(df: DataFrame, text: str = "ticket_time") -> DataFrame:
    """Add ``event_time``, ``event_year``, ``event_month``, ``event_day`` and ``event_hour``.

    The layout test runs once per row inside a one-row generator. Catalyst
    substitutes a projected expression into every filter and projection that
    uses it, so a test written as a plain column would run again for each
    calendar part and each rule; predicates on a generator's output stay above
    it, so here it runs once. The cheap integer checks on top of it may be
    repeated. A DataFrame that already has the columns is returned unchanged.
    """
    if all(c in df.columns for c in EVENT_COLUMNS):
        return df
    flagged = df.selectExpr("*", f"inline(array(struct(`{text}` RLIKE {sql_string(TICKET_TIME_PATTERN)} AS _layout)))")
    checked = flagged.selectExpr("*", f"{_parse_sql(text, layout='_layout')['valid']} AS _valid")
    sql = _parse_sql(text, layout="_layout", valid="_valid")
    return checked.selectExpr(
        *[f"`{c}`" for c in df.columns],
        f"{sql['ts']} AS event_time",
        f"{sql['year']} AS event_year",
        f"{sql['month']} AS event_month",
        f"{sql['day']} AS event_day",
        f"{sql['hour']} AS event_hour",
    )


def event_fields() -> EventTime:
    """The event time and parts as columns added by ``with_event_fields``."""
    return EventTime(
        ts=F.col("event_time"),
        year=F.col("event_year"),
        month=F.col("event_month"),
        day=F.col("event_day"),
        hour=F.col("event_hour"),
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


# Ticket time layouts that devices send, in the order in which they are tried.
TICKET_TIME_LAYOUTS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-ddTHH:mm:ss", "yyyy-MM-dd", "dd/MM/yyyy HH:mm")


def times_by_layout(tickets: DataFrame, layouts: tuple[str, ...] = TICKET_TIME_LAYOUTS) -> DataFrame:
    """``id, ticket_time, event_time, layout``: each time text read in UTC by the first layout it fits.

    A layout is written with ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm``, ``ss`` and
    separators; parts it lacks are 0. A text fits if it has exactly these digits and
    separators and names a real date and time.
    """
    text, found = F.col("ticket_time"), F.lit(None).cast("struct<event_time:timestamp,layout:string>")
    for layout in reversed(layouts):
        pattern = "^" + re.sub("[yMdHms]", "[0-9]", re.sub(r"[^\w\s:/-]", lambda m: re.escape(m[0]), layout)) + r"\z"

        def part(letters: str, layout: str = layout) -> Column:
            at = layout.find(letters)
            return F.lit(0) if at < 0 else F.substring(text, at + 1, len(letters)).try_cast("int")

        hour, minute, second = part("HH"), part("mm"), part("ss")
        day = F.try_to_date(F.format_string("%04d-%02d-%02d", part("yyyy"), part("MM"), part("dd")), "yyyy-MM-dd")
        seconds = F.unix_date(day).cast("long") * 86400 + hour * 3600 + minute * 60 + second
        fits = text.rlike(pattern) & (hour < 24) & (minute < 60) & (second < 60) & day.isNotNull()
        read = F.struct(F.timestamp_seconds(seconds).alias("event_time"), F.lit(layout).alias("layout"))
        found = F.when(fits, read).otherwise(found)
    return tickets.select("id", "ticket_time", found.alias("_read")).select("id", "ticket_time", "_read.*")
