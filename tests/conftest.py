"""Shared fixtures: a local Spark session and builders of small raw tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

LEGACY_SCHEMA = (
    "rec_no bigint, extract_year int, nu_notific string, tp_not string, id_agravo string, dt_notific date, "
    "nu_ano int, sg_uf_not string, id_municip string, id_unidade string, dt_sin_pri date, nu_idade_n string, "
    "cs_sexo string, cs_gestant string, cs_raca string, cs_escol_n string, sg_uf string, id_mn_resi string, "
    "classi_fin string, criterio string, tpautocto string, evolucao string, dt_obito date, dt_encerra date, "
    "dt_digita date"
)
RECENT_SCHEMA = (
    "nu_notific string, extract_year int, tp_not string, id_agravo string, dt_notific string, sg_uf_not string, "
    "id_municip string, id_unidade string, nu_ano string, id_mn_resi string, sg_uf string, cs_zona string, "
    "cs_sexo string, nu_idade_n string, cs_raca string, cs_gestant string, dt_sin_pri string, dt_invest string, "
    "criterio string, classi_fin string, tpautocto string, evolucao string, dt_obito string, dt_encerra string, "
    "dt_digita string, ds_obs string"
)
LEGACY_COLUMNS = [c.split()[0] for c in LEGACY_SCHEMA.split(", ")]
RECENT_COLUMNS = [c.split()[0] for c in RECENT_SCHEMA.split(", ")]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("arbowatch-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()):
        folder = tempfile.mkdtemp(prefix="arbowatch-test-checkpoints-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def test_data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(test_data_root):
    return os.path.join(test_data_root, "sf0.01")


def legacy_row(**values):
    """One typed extract row; unspecified fields take plain, valid defaults."""
    base = dict(
        rec_no=1, extract_year=2020, nu_notific="0000001", tp_not="2", id_agravo="A928",
        dt_notific=dt.date(2020, 3, 10), nu_ano=2020, sg_uf_not="25", id_municip="250010",
        id_unidade="0123456", dt_sin_pri=dt.date(2020, 3, 5), nu_idade_n="4030", cs_sexo="F",
        cs_gestant="5", cs_raca="4", cs_escol_n=None, sg_uf="25", id_mn_resi="250010", classi_fin="1",
        criterio="1", tpautocto="1", evolucao="1", dt_obito=None, dt_encerra=dt.date(2020, 4, 1),
        dt_digita=dt.date(2020, 3, 12),
    )
    base.update(values)
    return tuple(base[c] for c in LEGACY_COLUMNS)


def recent_row(**values):
    """One delimited-text extract row; unspecified fields take plain, valid defaults."""
    base = dict(
        nu_notific="0000002", extract_year=2024, tp_not="2", id_agravo="A928", dt_notific="2024-03-10",
        sg_uf_not="25", id_municip="250010", id_unidade="1234567", nu_ano="2024", id_mn_resi="250010",
        sg_uf="25", cs_zona="1", cs_sexo="M", nu_idade_n="4040", cs_raca="1", cs_gestant="6",
        dt_sin_pri="2024-03-05", dt_invest=None, criterio="1", classi_fin="2", tpautocto="1", evolucao="1",
        dt_obito=None, dt_encerra="2024-04-01", dt_digita="2024-03-12", ds_obs=None,
    )
    base.update(values)
    return tuple(base[c] for c in RECENT_COLUMNS)


@pytest.fixture
def raw_tables(spark):
    """Builder of the four raw inputs of the case table from row lists."""

    def build(legacy=(), recent=(), municipalities=None, facilities=None):
        # Made-up lookups for the tests: two municipalities and two facilities.
        municipalities = municipalities if municipalities is not None else [(250010, "São Tomé"), (250020, "Areia")]
        facilities = facilities if facilities is not None else [
            (123456, "Posto Central", "01", 250010), (1234567, "Hospital Regional", "05", None)]
        return (
            spark.createDataFrame(list(legacy), LEGACY_SCHEMA),
            spark.createDataFrame(list(recent), RECENT_SCHEMA),
            spark.createDataFrame(municipalities, "id_mn_resi bigint, municipio string"),
            spark.createDataFrame(facilities, "id_unidade bigint, no_unidade string, tp_unidade string, id_municip bigint"),
        )

    return build


@pytest.fixture
def write_inputs(spark):
    """Write raw inputs as Parquet tables in a fresh folder and return the folder."""

    def write(tables: dict) -> str:
        folder = tempfile.mkdtemp(prefix="arbowatch-inputs-")
        for name, df in tables.items():
            df.write.parquet(os.path.join(folder, f"{name}.parquet"))
        return folder

    return write
