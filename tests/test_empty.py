"""Operators on empty tables return empty results or zero counts, never errors."""

from ticketflow.operators import estimates, fees, integrity, leaderboards, quality, trends
from ticketflow.schemas import AUTOMOBILES, PEOPLE
from tests.fixtures import TICKETS


def test_empty_tables(spark):
    tickets = spark.createDataFrame([], TICKETS)
    people = spark.createDataFrame([], PEOPLE)
    autos = spark.createDataFrame([], AUTOMOBILES)
    validated = quality.validate(tickets)
    s = quality.quality_summary(validated).collect()[0]
    assert tuple(s) == (0, 0, 0, None)
    assert quality.error_breakdown(validated).count() == 0
    assert tuple(integrity.officer_integrity(tickets, people).collect()[0]) == (0, 0, 0)
    assert tuple(integrity.plate_integrity(tickets, autos).collect()[0]) == (0, 0, 0)
    valid = quality.valid_tickets(tickets)
    assert fees.top_payers(fees.fees_per_owner(valid, autos, people)).count() == 0
    assert fees.payer_ranking(fees.fees_per_owner(valid, autos, people)).count() == 0
    assert leaderboards.officer_ranking(leaderboards.tickets_per_officer(valid, people)).count() == 0
    assert trends.yearly_trend(valid).count() == 0
    assert trends.monthly_change(valid).count() == 0
    fit = estimates.monthly_trend_fit(valid).collect()[0]
    assert (fit.months, fit.slope, fit.intercept, fit.r2) == (0, None, None, None)
    assert estimates.approx_reading_quantiles(valid).count() == 0
