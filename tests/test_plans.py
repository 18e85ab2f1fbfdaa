"""Physical plans: built-in expressions only, pushed-down scans, top-k without a full sort."""

import pytest

from ticketflow.operators import merge
from ticketflow.plans import reports
from ticketflow.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["top_payers", "fees_per_owner", "tickets_per_officer", "validate_tickets",
                                  "payer_ranking", "late_arrivals", "ticket_fees"])
def test_no_python_evaluation(spark, data_dir, name):
    p = plan(getattr(reports, name)(spark, f"{data_dir}/sf0.001"))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_leaderboards_use_top_k(spark, data_dir):
    for name in ("top_payers", "top_officer", "top_months", "invalid_sample"):
        assert "TakeOrderedAndProject" in plan(getattr(reports, name)(spark, f"{data_dir}/sf0.001"))


def test_valid_filter_and_columns_reach_the_scan(spark, data_dir):
    df = reports.fees_per_owner(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(id), IsNotNull(license_plate)" in text
    ticket_scan = [line for line in text.splitlines() if "tickets.parquet" in line][0]
    assert "recorded_mph_over_limit" not in ticket_scan and "loaded_at" not in ticket_scan


def test_tickets_are_aggregated_before_the_owner_join(spark, data_dir):
    df = reports.fees_per_owner(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # The first aggregate over tickets is keyed by plate, below every join.
    lines = text.splitlines()
    agg_on_plate = [i for i, line in enumerate(lines) if line.lstrip(" :+-").startswith("Aggregate [license_plate")]
    joins = [i for i, line in enumerate(lines) if "Join" in line]
    assert agg_on_plate and max(agg_on_plate) > min(joins)


def test_large_shuffles_are_dealt_into_many_parts(spark, tmp_path):
    spark.range(10).selectExpr("string(id) AS id", "'x' AS license_plate").write.parquet(f"{tmp_path}/tickets.parquet")
    for job in (reports.dedupe_tickets, reports.latest_ticket_versions):
        plan = job(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
        assert ", 200)" in plan.split("hashpartitioning(")[1].split("\n")[0], plan


def test_merged_tickets_are_dealt_into_many_parts(spark, data_dir):
    tickets = tables.load_table(spark, f"{data_dir}/sf0.001", "tickets")
    text = plan(merge.upsert_tickets(tickets, tickets.limit(5)))
    assert "hashpartitioning(id" in text and ", 200)" in text.split("hashpartitioning(id")[1].split("\n")[0], text


def test_a_task_reads_a_small_part_of_a_stored_table(spark):
    setting = "spark.sql.files.maxPartitionBytes"
    fresh, own = spark.newSession(), spark.newSession()
    own.conf.set(setting, "64m")
    for session in (fresh, own):
        tables.deal_finely(session)
    assert int(fresh.conf.get(setting)) <= 16 << 20 and own.conf.get(setting) == "64m"
