"""Outcomes of pregnancies with probable infection, by hand on made-up notifications and births."""

from __future__ import annotations

import datetime as dt

from arbowatch.functions import codebooks
from arbowatch.plans.pregnancies import followed_pregnancies, infected_pregnancies, pregnancy_outcomes
from tests.conftest import RECENT_SCHEMA, recent_row

BIRTHS = ("birth_id bigint, birth_date date, id_mn_resi string, nu_notific string, id_municip string, dt_notific date,"
          " gestation_weeks int, anomalies array<string>")


def test_outcomes_by_hand(spark):
    def notified(number, gestant, **more):
        return recent_row(**{"nu_notific": number, "cs_sexo": "F", "cs_gestant": gestant, "dt_notific": "2024-03-10", "classi_fin": "1"} | more)

    rows = [
        notified("a", "1"), notified("a", "3", dt_digita="2024-05-01"),  # the earlier period counts
        notified("b", "2", classi_fin="2", dt_digita="bad"), notified("b", "5", classi_fin=None),  # taken up again
        notified("c", "1", dt_digita="2024-01-01"), notified("c", "1", classi_fin="2"),  # discarded in the end
        notified("d", "1", cs_sexo="M"), notified("e", "5"), notified("f", "1", dt_notific=None), notified("g", "1"),
        notified("h", "2", classi_fin="2", dt_digita=None), notified("h", "2", classi_fin="1", dt_digita="bad"),
    ]
    day, later = dt.date(2024, 3, 10), dt.date(2024, 6, 1)

    def born(i, number, anomalies, on=later):
        return (i, on, "250010", number, number and "250010", number and day, 39, anomalies)

    births = spark.createDataFrame([
        born(1, "a", ["q021"]), born(2, "a", []), born(3, "b", None), born(4, "b", ["Q70", None], day), born(5, "c", ["Q02"]),
        born(6, "g", ["Q02"], dt.date(2024, 3, 9)), born(7, None, []), born(8, None, [None]), born(9, "zz", []),
    ], BIRTHS)
    pregnancies = infected_pregnancies(spark.createDataFrame(rows, RECENT_SCHEMA))
    book = next(book for field, book, _ in codebooks.CASE_CODEBOOKS if field == "cs_gestant")
    first, second = (spark.range(1).selectExpr(f"{codebooks.decode(repr(code), book)} AS label").first().label for code in "12")
    assert {(r.nu_notific, r.period) for r in pregnancies.collect()} == {("a", first), ("b", second), ("g", first), ("h", second)}
    followed = followed_pregnancies(pregnancies, births)
    assert {(r.nu_notific, r.birth_id) for r in followed.collect()} == {("a", 1), ("a", 2), ("b", 3), ("b", 4), ("g", None), ("h", None)}
    assert {tuple(r) for r in pregnancy_outcomes(followed, births).collect()} == {
        (first, 2, 1, 2, 2, 1, 1, 500.0, 1.25), (second, 2, 1, 2, 1, 1, 0, 0.0, 0.0), (None, 0, 0, 5, 5, 2, 2, 400.0, 1.0)}
    nothing = pregnancy_outcomes(followed.limit(0), births.limit(0)).collect()
    assert [tuple(r) for r in nothing] == [(None, 0, 0, 0, 0, 0, 0, None, None)]
