"""The end-to-end ticket report: validate, check keys and answer the three questions.

The questions are: which officer issued the most valid tickets, which three
months had the most valid tickets, and which ten owners were assessed the
highest fees. Answers come back as rows of ``(question, rank, key, value)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketflow.functions.calendar import with_event_fields
from ticketflow.functions.fees import fee
from ticketflow.operators import fees, leaderboards, trends
from ticketflow.operators.ranking import top_k
from ticketflow.schemas import TICKET_COLUMNS


def _ranked(df: DataFrame, question: str, order: list, key: str, value: str) -> DataFrame:
    # The input is a top-k result of at most a handful of rows.
    w = Window.orderBy(*order)
    return df.select(
        F.lit(question).alias("question"),
        F.row_number().over(w).cast("int").alias("rank"),
        F.col(key).cast("string").alias("key"),
        F.col(value).cast("long").alias("value"),
    )


def answers(valid: DataFrame, people: DataFrame, automobiles: DataFrame) -> DataFrame:
    """Rows (question, rank, key, value) for top_officer, top_months and top_payers."""
    officer = leaderboards.top_officer(leaderboards.tickets_per_officer(valid, people))
    months = trends.top_months(valid)
    payers = fees.top_payers(fees.fees_per_owner(valid, automobiles, people))
    return (
        _ranked(officer, "top_officer",
                [F.desc("ticket_count"), F.asc_nulls_first("officer_id"), F.asc_nulls_first("first_name"),
                 F.asc_nulls_first("last_name")], "officer_id", "ticket_count")
        .unionByName(_ranked(months, "top_months",
                             [F.desc("ticket_count"), F.asc_nulls_first("year"), F.asc_nulls_first("month")],
                             "year_month", "ticket_count"))
        .unionByName(_ranked(payers, "top_payers",
                             [F.desc("total_fees_paid"), F.asc_nulls_first("person_id"),
                              F.asc_nulls_first("first_name"), F.asc_nulls_first("last_name")],
                             "person_id", "total_fees_paid"))
    )


# ------------------------------------------------------------ answers from stored totals

#: What one total belongs to: an officer or owner by id and name, or a month.
GROUP = ["question", "id", "first_name", "last_name", "year", "month"]
#: How many groups each question names.
NAMED = {"top_officer": 1, "top_months": 3, "top_payers": 10}


#: Bits that landed ids are hashed to. A row holds 64 of them, so every task can get them all.
ID_BITS = 1 << 25


def may_have_landed(tickets: DataFrame, landed: DataFrame) -> DataFrame:
    """The tickets whose id is in ``landed``, and a few others whose id falls on the same bit.

    However many ids landed, their bits fill at most half a million rows. Every task gets
    these and sifts the tickets it reads, so tickets of other ids are not shuffled.
    """
    place = f"(xxhash64(id) & {ID_BITS - 1})"
    word, bit = F.expr(f"shiftright({place}, 6)"), F.expr(f"shiftleft(1L, CAST({place} & 63 AS INT))")
    words = landed.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    found = tickets.withColumn("_word", word).join(F.broadcast(words), "_word")
    return found.where(F.col("_bits").bitwiseAND(bit) != 0).select(*tickets.columns)


def ticket_changes(tickets: DataFrame, landed: DataFrame) -> DataFrame:
    """What landed tickets change: superseded versions with ``change`` -1, new latest versions with +1.

    One aggregate per id finds both versions. An id that did not land has the same version
    before and after, as have landed tickets that are no later than the stored version;
    these change nothing.
    """
    new = landed.where("id IS NOT NULL").select(*TICKET_COLUMNS, F.lit(True).alias("_landed"))
    old = may_have_landed(tickets.where("id IS NOT NULL"), new).select(*TICKET_COLUMNS, F.lit(False).alias("_landed"))
    # The id stands beside the versions; those are compared by load time and file first.
    version = F.struct("loaded_at", "source_file", *[c for c in TICKET_COLUMNS if c not in ("id", "loaded_at", "source_file")])
    both = old.union(new).groupBy("id").agg(
        F.max(F.when(~F.col("_landed"), version)).alias("before"), F.max(version).alias("after")
    )
    signed = [F.struct(F.lit(sign).alias("change"), F.col(side).alias("ticket")) for sign, side in ((-1, "before"), (1, "after"))]
    changed = both.where("NOT before <=> after").select("id", F.inline(F.array(*signed))).where("ticket IS NOT NULL")
    return changed.select("change", *["id" if c == "id" else f"ticket.{c}" for c in TICKET_COLUMNS])


def totals(valid: DataFrame, people: DataFrame, automobiles: DataFrame) -> DataFrame:
    """The totals behind all three questions: ``GROUP`` and ``value``.

    ``valid`` has a column ``change``: 1 for tickets that count and -1 for those to take out
    of earlier totals. Tickets are added up per officer id, month and plate before the joins.
    """
    valid = with_event_fields(valid)
    officers = valid.groupBy("officer_id").agg(F.sum("change").alias("n")).where("n <> 0")
    officers = officers.join(leaderboards.officer_rows(people), "officer_id").selectExpr(
        "'top_officer' AS question", "officer_id AS id", "first_name", "last_name", "CAST(NULL AS INT) AS year", "CAST(NULL AS INT) AS month", "n"
    )
    months = valid.groupBy("event_year", "event_month").agg(F.sum("change").alias("n")).selectExpr(
        "'top_months' AS question", "CAST(NULL AS STRING) AS id", "CAST(NULL AS STRING) AS first_name", "CAST(NULL AS STRING) AS last_name",
        "event_year AS year", "event_month AS month", "n",
    )
    payers = valid.groupBy("license_plate").agg(F.sum(fee() * F.col("change")).alias("n")).where("n <> 0")
    payers = payers.join(fees.owners_by_plate(automobiles, people), "license_plate").selectExpr(
        "'top_payers' AS question", "person_id AS id", "first_name", "last_name", "CAST(NULL AS INT) AS year", "CAST(NULL AS INT) AS month", "n"
    )
    return officers.union(months).union(payers).groupBy(*GROUP).agg(F.sum("n").alias("value"))


def answers_from_totals(found: DataFrame) -> DataFrame:
    """Rows (question, rank, key, value, previous_value), ranked and with ties broken as by ``answers``."""
    order = [F.desc("value"), *[F.asc_nulls_first(c) for c in GROUP[1:]]]
    key = F.when(F.col("question") == "top_months", F.concat("year", "month")).otherwise(F.col("id"))
    parts = [top_k(found.where((F.col("question") == question) & (F.col("value") > 0)), k, order) for question, k in NAMED.items()]
    named = parts[0].union(parts[1]).union(parts[2])
    # At most a handful of rows per question are left.
    rank = F.row_number().over(Window.partitionBy("question").orderBy(*order))
    return named.select("question", rank.alias("rank"), key.alias("key"), "value", "previous_value")
