"""Analyses over small hand-built extracts, including odd rows."""

from __future__ import annotations

import datetime as dt

from arbowatch.plans import cases as case_plans
from arbowatch.plans import quality, tables, trends
from tests.conftest import legacy_row, recent_row


def prepared(raw_tables, legacy=(), recent=(), **kw):
    leg, rec, mun, fac = raw_tables(legacy, recent, **kw)
    return case_plans.prepare_cases(leg, rec, mun, fac)


def test_case_table_filter_lookups_and_cleaning(raw_tables):
    legacy = [
        legacy_row(rec_no=1),
        legacy_row(rec_no=2, sg_uf_not="26"),
        legacy_row(rec_no=3, sg_uf_not=None),
        legacy_row(rec_no=4, id_mn_resi="999999", id_unidade="123456"),
    ]
    recent = [recent_row(sg_uf_not=" 25 ", cs_sexo=" F", dt_sin_pri="20240305", classi_fin="NA"),
              recent_row(dt_sin_pri="05/03/2024", id_unidade="0123456")]
    out = prepared(raw_tables, legacy, recent).collect()
    assert len(out) == 4
    by_rec = {r.rec_no: r for r in out if r.rec_no}
    assert by_rec["1"].residence == "São Tomé" and by_rec["1"].facility_name is None  # leading zero: no match
    assert by_rec["4"].residence is None and by_rec["4"].facility_name == "Posto Central"
    rec = [r for r in out if r.rec_no is None]
    cleaned = [r for r in rec if r.cs_sexo == "F"][0]
    assert cleaned.onset_date == dt.date(2024, 3, 5) and cleaned.classi_fin is None
    assert [r for r in rec if r.cs_sexo == "M"][0].onset_date is None


def test_repeated_lookup_code_multiplies_rows(raw_tables):
    # Made-up lookup with one code listed twice.
    mun = [(250010, "São Tomé"), (250010, "São Tomé (distrito)")]
    out = prepared(raw_tables, [legacy_row()], municipalities=mun)
    # Residence and notifying municipality both match twice: four rows.
    assert out.count() == 4


def test_annual_incidence_population_periods(raw_tables):
    legacy = [legacy_row(rec_no=i, dt_sin_pri=dt.date(2021, 5, 1)) for i in range(1000)]
    legacy += [legacy_row(rec_no=2000 + i, dt_sin_pri=dt.date(2022, 5, 1), extract_year=2022) for i in range(1000)]
    got = {r.onset_year: (r.cases, r.population, r.incidence)
           for r in trends.annual_incidence(prepared(raw_tables, legacy)).collect()}
    assert got == {2021: (1000, 3766528, 26.5), 2022: (1000, 3974687, 25.2)}


def test_completeness_race_example(raw_tables):
    legacy = [legacy_row(rec_no=i, cs_raca=c) for i, c in enumerate(["1", "4", "9", "7", None])]
    got = {r.variable: (r.completeness, r.grade) for r in quality.completeness_scorecard(prepared(raw_tables, legacy)).collect()}
    assert got["comp_CS_RACA"] == (40.0, "Muito Ruim")
    assert got["comp_DT_NOTIFIC"] == (100.0, "Excelente")


def test_implausible_and_consistency_rules(raw_tables):
    legacy = [
        legacy_row(rec_no=1, cs_sexo="M", cs_gestant="6"),
        legacy_row(rec_no=2, cs_sexo="M", cs_gestant="1", evolucao="2", dt_obito=None),
        legacy_row(rec_no=3, nu_idade_n="4-01"),
        legacy_row(rec_no=4, dt_sin_pri=dt.date(2020, 1, 10), dt_notific=dt.date(2020, 3, 10)),
        legacy_row(rec_no=5, dt_sin_pri=dt.date(2020, 1, 9), dt_notific=dt.date(2020, 3, 10)),
        legacy_row(rec_no=6, cs_sexo=None, cs_gestant=None, dt_sin_pri=None),
    ]
    cases = prepared(raw_tables, legacy)
    assert quality.implausible_count(cases).first().cases == 3
    assert quality.implausible_count(cases, intended=True).first().cases == 2
    written = {r.nu_notific + str(i): r for i, r in enumerate(quality.consistency_flags(cases).collect())}
    assert all(r.flag_death_no_date == 0 for r in written.values())
    flags = sorted(((r.flag_pregnant_male, r.flag_death_no_date, r.flag_late_notification)
                    for r in quality.consistency_flags(cases, intended=True).collect()), key=repr)
    assert flags == sorted([(0, 0, 0), (1, 1, 0), (0, 0, 0), (0, 0, 0), (0, 0, 1), (None, 0, 0)], key=repr)
    score = {r.rule: r.consistency for r in quality.consistency_scorecard(cases).collect()}
    assert score["consistencia_gestante"] == 100.0 and score["consistencia_data_sintomas"] == 83.3


def test_closure_classes_and_table(raw_tables):
    notified = dt.date(2020, 3, 10)
    legacy = [legacy_row(rec_no=i, dt_notific=notified, dt_encerra=c) for i, c in enumerate(
        [notified - dt.timedelta(days=1), notified + dt.timedelta(days=60), notified + dt.timedelta(days=61), None])]
    cases = prepared(raw_tables, legacy)
    got = sorted((r.closure_days, r.closure_class) for r in quality.closure_class(cases).collect() if r.closure_days is not None)
    assert got == [(-1, "Oportuno (≤60 dias)"), (60, "Oportuno (≤60 dias)"), (61, "Inoportuno (> 60 dias)")]
    table = {r.closure_class: (r.n, r.percent) for r in quality.closure_table(cases).collect()}
    assert table == {"Oportuno (≤60 dias)": (2, "50.0%"), "Inoportuno (> 60 dias)": (1, "25.0%"),
                     "Não informado": (1, "25.0%"), "Total": (4, "100.0%")}


def test_out_of_period_and_anomalies(raw_tables):
    legacy = [
        legacy_row(rec_no=1, dt_sin_pri=dt.date(2015, 6, 1), dt_notific=dt.date(2016, 1, 5)),
        legacy_row(rec_no=2, dt_sin_pri=dt.date(1947, 6, 15)),
        legacy_row(rec_no=3, dt_sin_pri=dt.date(2020, 3, 20), dt_notific=dt.date(2020, 3, 10)),
        legacy_row(rec_no=4, dt_notific=None),
    ]
    cases = prepared(raw_tables, legacy)
    oop = sorted(((r.onset_year, r.is_total, r.cases) for r in quality.out_of_period(cases).collect()), key=repr)
    assert oop == sorted([(1947, False, 1), (2015, False, 1), (None, True, 2)], key=repr)
    assert quality.date_anomalies(cases).count() == 3
    rate = quality.date_anomaly_rate(cases).first()
    assert (rate.anomalies, rate.percent) == (3, 75.0)


def test_crosstab_total_equals_cases(raw_tables):
    cases = prepared(raw_tables, [legacy_row(rec_no=i, cs_sexo=s) for i, s in enumerate(["F", "M", None, "I", "F"])])
    grand = [r for r in tables.age_band_by_sex(cases).collect() if r.row_total and r.col_total]
    assert [r.cases for r in grand] == [5]


def test_case_fatality_counts_deaths_from_the_disease_among_confirmed(raw_tables):
    on = dt.date(2020, 3, 5)
    legacy = [
        legacy_row(rec_no=1, dt_sin_pri=on, classi_fin="1", evolucao="2"),
        legacy_row(rec_no=2, dt_sin_pri=on, classi_fin="1", evolucao="3"),  # death from another cause
        legacy_row(rec_no=3, dt_sin_pri=on, classi_fin="1", evolucao=None),
        legacy_row(rec_no=4, dt_sin_pri=on, classi_fin="2", evolucao="2"),  # discarded
        legacy_row(rec_no=5, dt_sin_pri=dt.date(2021, 3, 5), classi_fin="8", evolucao="2"),
    ]
    got = {r.onset_year: tuple(r)[1:] for r in trends.case_fatality_by_year(prepared(raw_tables, legacy)).collect()}
    assert sorted(got) == list(range(2016, 2025))
    assert got[2020] == (3, 1, 33.33)
    assert got[2021] == (0, 0, None)


def test_pregnant_probable_excludes_males_discarded_and_not_pregnant(raw_tables):
    on = dt.date(2019, 6, 1)
    legacy = [
        legacy_row(rec_no=1, dt_sin_pri=on, cs_sexo="F", cs_gestant="2", classi_fin="1"),
        legacy_row(rec_no=2, dt_sin_pri=on, cs_sexo="F", cs_gestant="2", classi_fin=None),
        legacy_row(rec_no=3, dt_sin_pri=on, cs_sexo="F", cs_gestant="4", classi_fin="8"),
        legacy_row(rec_no=4, dt_sin_pri=on, cs_sexo="M", cs_gestant="1", classi_fin="1"),
        legacy_row(rec_no=5, dt_sin_pri=on, cs_sexo="F", cs_gestant="1", classi_fin="2"),
        legacy_row(rec_no=6, dt_sin_pri=on, cs_sexo="F", cs_gestant="5", classi_fin="1"),
        legacy_row(rec_no=7, dt_sin_pri=dt.date(2014, 1, 1), cs_sexo="F", cs_gestant="3", classi_fin="1"),
    ]
    got = sorted(tuple(r) for r in tables.pregnant_probable_by_year(prepared(raw_tables, legacy)).collect())
    assert got == [(2019, "2ºTrimestre", 2), (2019, "Idade gestacional Ignorada", 1)]


def test_delay_by_area_keeps_one_case_areas_and_the_exact_median(raw_tables):
    notified = dt.date(2020, 3, 20)
    legacy = [legacy_row(rec_no=i, dt_notific=notified, dt_sin_pri=notified - dt.timedelta(days=d))
              for i, d in enumerate([1, 2, 10, 11])]
    legacy.append(legacy_row(rec_no=9, id_municip="250020", dt_notific=notified, dt_sin_pri=notified))
    legacy.append(legacy_row(rec_no=10, id_municip="250020", dt_notific=notified, dt_sin_pri=None))
    got = {r.id_municip: r for r in trends.notification_delay_by_area(prepared(raw_tables, legacy)).collect()}
    assert (got["250010"].n, got["250010"].mean_days, got["250010"].median_days) == (4, 6.0, 6.0)
    assert got["250020"].notifying_area == "Areia"
    assert (got["250020"].n, got["250020"].sd_days, got["250020"].median_days) == (1, None, 0.0)


def test_age_sex_pyramid_shares_sum_to_each_year(raw_tables):
    legacy = [legacy_row(rec_no=i, nu_idade_n=a, cs_sexo=s, dt_sin_pri=dt.date(2018, 1, 10))
              for i, (a, s) in enumerate([("4030", "F"), ("4031", "F"), ("4003", "M"), (None, None)])]
    rows = tables.age_sex_pyramid(prepared(raw_tables, legacy)).collect()
    assert sorted(((r.age_band, r.cs_sexo, r.cases, r.share) for r in rows), key=repr) == sorted([
        ("30 a 39 anos", "F", 2, 50.0), ("1 a 4 anos", "M", 1, 25.0), (None, None, 1, 25.0)], key=repr)


def test_facility_timeliness_bounds(raw_tables):
    notified = dt.date(2020, 3, 20)
    legacy = [legacy_row(rec_no=i, id_unidade="1234567", dt_notific=notified,
                         dt_sin_pri=None if d is None else notified - dt.timedelta(days=d))
              for i, d in enumerate([0, 7, 8, -1, None])]
    rows = trends.facility_timeliness(prepared(raw_tables, legacy)).collect()
    assert [(r.id_unidade, r.facility_name, r.notified_year, r.cases, r.timely, r.timely_percent) for r in rows] == [
        ("1234567", "Hospital Regional", 2020, 4, 2, 50.0)]
