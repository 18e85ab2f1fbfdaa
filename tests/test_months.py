"""Months are published once, as soon as any ticket, valid or not, is loaded after they close. The tickets are made up."""

import datetime as dt

from tests.fixtures import TICKETS
from ticketflow.plans.workspace import new_work_dir
from ticketflow.streaming import months


def ticket(time, loaded, school=False, number="T"):
    return (number, "P", "O1", 5, school, 30, time, False, "f.json", dt.datetime.fromisoformat(loaded))


def test_months_close_once(spark):
    out = new_work_dir(spark, "months")

    def load(part, rows):
        spark.createDataFrame(rows, TICKETS).coalesce(1).write.parquet(f"{out}/in/part={part}")
        stream = spark.readStream.schema(TICKETS).parquet(f"{out}/in/*")
        for query in months.start_month_closing(stream, f"{out}/published", f"{out}/late", f"{out}/progress"):
            query.awaitTermination()
        return sorted(map(tuple, months.read_closed_months(spark, f"{out}/published", f"{out}/late").collect()))

    # March 2022 closes on the first of May, at midnight.
    assert load(1, [ticket("2022-03-05", "2022-03-06"), ticket("2022-03-31 23:59:59", "2022-04-30T23:59:59", True)]) == []
    assert load(2, [ticket("2022-03-07", "2022-04-30T23:59:59"), ticket("N/A", "2022-04-30T23:59:59")]) == []
    # A ticket without an id does not count, but closes the month.
    assert load(3, [ticket("2022-04-07", "2022-05-01", number=None)]) == [(2022, 3, 3, 120, 0)]
    late = [ticket("2022-03-09", "2022-05-01"), ticket("2021-01-09", "2022-05-02"), ticket("2022-05-09", "2022-05-10")]
    assert load(4, late) == [(2021, 1, 0, 0, 1), (2022, 3, 3, 120, 1)]
    assert spark.read.schema(months.PUBLISHED).parquet(f"{out}/published").count() == 1


def test_closing_time_is_worked_out_once_per_ticket(spark):
    arrivals = months.with_closing_time(spark.createDataFrame([], TICKETS), 30, dt.date(2024, 6, 30))
    used = arrivals.where("loaded_at < closes_at").groupBy("closes_at", "event_month").count()
    plan = used._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("last_day(") == 1 and plan.count("RLIKE") == 1
