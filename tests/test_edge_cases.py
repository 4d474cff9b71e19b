"""Registry and lake edge cases, read from CSV with the registry's own headers.

The rows are made up for the test: eight registry periods and twelve files
that pin down inclusive bounds, UTC dates, handover fan-out, the active
flag, duplicate periods, null keys and the size limit.
"""

import pytest
from pyspark.sql import functions as F

from starcube.operators import cleaning, dimensions, fact, matching
from starcube.sources import schemas
from starcube.sources.tables import read_table

REGISTRY_CSV = """Estação,Sigla da rede,Nome da Rede,Lat,Long,Alt,Localidade,Estado,Sensor,Tipo BB SP,S/N Sensor,DAS,S/N DAS,Data Início Greg,Data Fim Greg,Ativa
AAA,N1,Rede Um,"-23,5","-46,25","760,0","Campus, São Paulo",SP,S-A,BB,007,D-A,100,20200101,20201231,Não
AAA,N1,Rede Um,"-23,5","-46,25","760,0","Campus, São Paulo",SP,S-B,BB,008,D-A,100,20201231,,Sim
BBB,N1,Rede Um,???,???,???,Manaus,AM,S-A,SP,009,D-B,101,20200101,20200630,Sim
CCC,N2,Rede Dois,"0,0005","-50,0",12,"Sítio, Distrito, Macapá",AP,S-C,BB,010,D-B,102,20200101,,Não
DDD,N2,Rede Dois,"-15,75","-47,5",1100," Brasília ",DF,S-C,BB,011,D-C,103,20200101,20201231,
EEE,N2,Rede Dois,"-8,0","-35,0",4,,PE,S-C,BB,012,D-C,104,20200101,,
DDD,N2,Rede Dois,"-15,75","-47,5",1100," Brasília ",DF,S-C,BB,011,D-C,103,20200101,20201231,
FFF,N2,Rede Dois,"-3,0","-38,5",20,Fortaleza,CE,S-C,BB,013,D-C,105,,,Sim
"""

LAKE_CSV = """filename,station,network,starttime,endtime,npts,delta,sampling_rate,calib,received_at
f01,AAA,N1,2020-01-01 00:00:00+00:00,2020-01-01 01:00:00+00:00,100,0.01,100.0,1.0,2020-01-02 00:00:00
f02,AAA,N1,2020-12-31 23:59:59.995000+00:00,2021-01-01 00:59:59.995000+00:00,200,0.01,100.0,1.0,2021-01-02 00:00:00
f03,AAA,N1,2020-12-31 22:00:00-03:00,2020-12-31 23:00:00-03:00,300,0.02,50.0,2.0,2021-01-02 00:00:00
f04,AAA,N1,2019-12-31 23:59:59+00:00,2020-01-01 00:59:59+00:00,400,0.01,100.0,1.0,2020-01-02 00:00:00
f05,BBB,N1,2021-05-05 12:00:00.5+00:00,2021-05-05 13:00:00.5+00:00,500,0.05,20.0,,2021-05-06 00:00:00
f06,CCC,N2,2020-06-15 12:00:00+00:00,2020-06-15 13:00:00+00:00,600,0.01,100.0,1.0,2020-06-16 00:00:00
f07,DDD,N2,2020-06-15 12:00:00.000000+00:00,2020-06-15 13:00:00+00:00,700,0.01,100.0,1.0,2020-06-16 00:00:00
f08,DDD,N2,2021-01-01 00:00:00+00:00,2021-01-01 01:00:00+00:00,800,0.01,100.0,1.0,2021-01-02 00:00:00
f09,EEE,N2,2020-06-15 12:00:00+00:00,2020-06-15 13:00:00+00:00,900,0.01,100.0,1.0,2020-06-16 00:00:00
f10,AAA,N2,2020-06-15 12:00:00+00:00,2020-06-15 13:00:00+00:00,1000,0.01,100.0,1.0,2020-06-16 00:00:00
f11,,N1,2020-06-15 12:00:00+00:00,2020-06-15 13:00:00+00:00,1100,0.01,100.0,1.0,2020-06-16 00:00:00
f12,FFF,N2,2020-06-15 12:00:00+00:00,2020-06-15 13:00:00+00:00,1200,0.01,100.0,1.0,2020-06-16 00:00:00
f13,AAA,N1,2020-01-01 00:00:00+00:00,2020-01-01 01:00:00+00:00,67108864,0.01,100.0,1.0,2020-01-02 00:00:00
"""


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    (folder / "registry.csv").write_text(REGISTRY_CSV, encoding="utf-8")
    (folder / "lake.csv").write_text(LAKE_CSV, encoding="utf-8")
    registry = cleaning.clean_registry(read_table(spark, str(folder / "registry.csv"), schemas.REGISTRY_RAW, "csv",
                                                  rename=schemas.REGISTRY_CSV_HEADERS))
    lake = cleaning.clean_lake(read_table(spark, str(folder / "lake.csv"), schemas.LAKE_RAW, "csv"))
    return lake, registry


def test_serials_keep_leading_zeros(inputs):
    _, registry = inputs
    assert sorted(r.sensor_serial for r in registry.select("sensor_serial").collect())[0] == "007"


def test_usable_periods_drop_open_inactive_and_unflagged(inputs):
    _, registry = inputs
    assert matching.usable_periods(registry).count() == 6


def test_validity_join(inputs):
    lake, registry = inputs
    matches = matching.validity_matches(lake, matching.usable_periods(registry))
    per_file = {r.filename: r.n for r in matches.groupBy("filename").agg(F.count("*").alias("n")).collect()}
    assert per_file == {"f01": 1, "f02": 2, "f03": 1, "f05": 1, "f07": 2, "f13": 1}


def test_fact_totals_and_overflow(inputs):
    lake, registry = inputs
    pairs = fact.matched_pairs(lake, registry)
    kept = fact.kept_pairs(pairs)
    totals = kept.agg(F.sum("npts").alias("npts"), F.sum("size_needed").alias("size")).first()
    assert (kept.count(), totals.npts, totals.size) == (7, 2700, 86400)
    assert [r.filename for r in fact.overflow_pairs(pairs).collect()] == ["f13"]


def test_fact_has_seventeen_columns_and_labels(inputs):
    lake, registry = inputs
    out = fact.build_fact(lake, registry, status_tail=2, licence_tail=3, limits=(2, 4))
    assert out.columns == fact.FACT_COLUMNS
    assert out.count() == 7
    assert out.filter(F.col("size").isNull()).count() == 0


def test_unmatched_reasons(inputs):
    lake, registry = inputs
    reasons = {r.filename: r.reason for r in matching.unmatched_files(lake, registry).collect()}
    assert reasons == {"f04": "no_valid_period", "f06": "no_valid_period", "f08": "no_valid_period",
                       "f09": "no_valid_period", "f10": "unknown_station", "f11": "null_key",
                       "f12": "no_valid_period"}


def test_one_time_member_per_instant(inputs):
    lake, _ = inputs
    members = dimensions.time_dimension(lake.filter(F.col("filename").isin("f06", "f07")), "start")
    assert members.count() == 1


def test_provider_members_split_place(inputs):
    _, registry = inputs
    rows = {r.station: (r.locality, r.city) for r in dimensions.provider_dimension(registry).collect()}
    assert rows["CCC"] == ("Sítio", "Distrito, Macapá")
    assert rows["DDD"] == (None, " Brasília ")
    assert rows["EEE"] == (None, None)
