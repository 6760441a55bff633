"""Pregnancies with a probable infection, followed to the birth.

An infection in pregnancy can harm the child. Births name the mother's
notification, so anomalies can be compared by the stage of pregnancy at which
she fell ill, and with births without a notified infection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arbowatch.functions import codebooks
from arbowatch.functions.dates import parse_date

PREGNANT = ("1", "2", "3", "4")
MICROCEPHALY = "Q02"
DISCARDED = "2"

_KEY = ("nu_notific", "id_municip", "notified")
_MEASURES = {
    "births": "count(birth_id)",
    "examined": "count_if(anomalies IS NOT NULL)",
    "anomalous": "count_if(exists(anomalies, a -> a IS NOT NULL))",
    "microcephaly": f"count_if(exists(anomalies, a -> startswith(upper(a), '{MICROCEPHALY}')))",
}


def infected_pregnancies(state_rows: DataFrame) -> DataFrame:
    """Notifications of pregnant women that were not discarded, with the earliest ``period`` of pregnancy they name.

    A notification is all rows of one number, municipality and date.  It is
    discarded if all rows typed last say so.
    """
    book = next(book for field, book, _ in codebooks.CASE_CODEBOOKS if field == "cs_gestant")
    pregnant = f"cs_sexo = 'F' AND cs_gestant IN ({', '.join(repr(p) for p in PREGNANT)})"
    rows = state_rows.selectExpr(
        "nu_notific", "id_municip", f"{parse_date('dt_notific')} AS notified", f"{parse_date('dt_digita')} AS typed",
        f"CASE WHEN {pregnant} THEN cs_gestant END AS gestation", f"classi_fin <=> '{DISCARDED}' AS discarded",
    ).where(" AND ".join(f"{k} IS NOT NULL" for k in _KEY))
    versions = rows.groupBy(*_KEY, "typed").agg(F.min("gestation").alias("gestation"), F.expr("bool_and(discarded) AS discarded"))
    notifications = versions.groupBy(*_KEY).agg(
        F.min("gestation").alias("gestation"), F.expr("max_by(discarded, struct(typed)) AS discarded"))
    return notifications.where("gestation IS NOT NULL AND NOT discarded").selectExpr(
        *_KEY, f"{codebooks.decode('gestation', book)} AS period")


def followed_pregnancies(pregnancies: DataFrame, births: DataFrame) -> DataFrame:
    """Every infected pregnancy beside its births, twins in rows of their own, and nulls where none is known."""
    born = births.selectExpr("nu_notific AS n", "id_municip AS m", "dt_notific AS d", "birth_id", "birth_date", "gestation_weeks", "anomalies")
    return pregnancies.join(born, F.expr("nu_notific = n AND id_municip = m AND notified = d AND birth_date >= d"), "left").drop("n", "m", "d")


def pregnancy_outcomes(followed: DataFrame, births: DataFrame) -> DataFrame:
    """Births and anomalies by the period of pregnancy at infection, and for all other births (null period).

    ``rate`` is microcephaly per 1,000 examined births, ``relative_rate`` its
    ratio to that of the other births.
    """
    measures = [F.expr(f"{sql} AS {name}") for name, sql in _MEASURES.items()]
    each = followed.groupBy(*_KEY, "period").agg(*measures)
    periods = each.groupBy("period").agg(
        F.count(F.lit(1)).alias("pregnancies"), F.expr("count_if(births > 0) AS followed"), *(F.sum(c).alias(c) for c in _MEASURES))
    # Every birth counts once: those of no infected pregnancy are all less the others.
    linked = periods.agg(*(F.expr(f"coalesce(sum({c}), 0L) AS linked_{c}") for c in _MEASURES))
    others = births.agg(*measures).join(linked, how="cross").selectExpr(
        "CAST(NULL AS STRING) AS period", "0L AS pregnancies", "0L AS followed", *(f"{c} - linked_{c} AS {c}" for c in _MEASURES))
    rated = periods.unionByName(others).selectExpr("*", "try_divide(1000D * microcephaly, examined) AS rate")
    return rated.selectExpr("*", "try_divide(rate, max(CASE WHEN period IS NULL THEN rate END) OVER ()) AS relative_rate")
