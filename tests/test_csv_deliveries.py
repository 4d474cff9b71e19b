"""CSV files are bound by their own headers, and what can't be read is quarantined.  All rows are made up."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from starcube.plans.warehouse import build_from_csv
from starcube.sources.schemas import LAKE_RAW, REGISTRY_CSV_HEADERS, REGISTRY_RAW
from starcube.sources.store import TableSet
from starcube.sources.tables import read_csv_deliveries

LAKE = "filename,station,network,starttime,endtime,npts,delta,sampling_rate,calib,received_at"
PERIOD = '{station},BR,Rede "Sul",-10,-20,5,"Praia, Rio",RJ,S1,BB,007,D1,008,20200101,,Sim'


def write(folder: Path, **files: str) -> str:
    folder.mkdir()
    for name, text in files.items():
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(folder)


def test_files_are_bound_by_their_own_headers(spark, tmp_path):
    path = write(tmp_path / "lake", a=f"﻿{LAKE}\n" + 'f1, S ,N,"2024-01-01 00:00:00+00:00",,"",0.01,100,NaN,2024-01-02 00:00:00Z\n',
                 b="calib,note,received_at,sampling_rate,delta,npts,endtime,starttime,network,station,filename\r\n"
                   '2,x,2024-01-02 00:00:00.000001Z,1,1,007,e,s,"N ""1"", é",\tS,f2\r\n'
                   "2,x,2024-01-02 00:00:00Z,1,1,many,e,s,N,S,f3\n1,,,,,,,,,,f4,extra\n",
                 c="no,header\n1,2\n", d="")
    rows = read_csv_deliveries(spark, path, LAKE_RAW)
    good = {r.filename: tuple(r)[1:9] for r in rows.filter("reason is null").collect()}
    assert good.keys() == {"f1", "f2"}
    assert good["f1"][:-1] == (" S ", "N", "2024-01-01 00:00:00+00:00", None, None, 0.01, 100.0) and good["f1"][-1] != good["f1"][-1]
    assert good["f2"] == ("\tS", 'N "1", é', "s", "e", 7, 1.0, 1.0, 2.0)
    bad = sorted((r.reason, r.line) for r in rows.filter("reason is not null").collect())
    assert bad == [("bad_npts", "2,x,2024-01-02 00:00:00Z,1,1,many,e,s,N,S,f3"), ("no_header", "1,2"), ("no_header", "no,header"),
                   ("wrong_number_of_fields", "1,,,,,,,,,,f4,extra")]
    micros = rows.filter("filename = 'f2'").select(F.unix_micros("received_at")).first()[0]
    assert micros == int(dt.datetime(2024, 1, 2, tzinfo=dt.UTC).timestamp()) * 1_000_000 + 1


def test_warehouse_from_csv_is_stored_with_quarantines(spark, tmp_path):
    lake = write(tmp_path / "lake", a=f"{LAKE}\nf1,A,BR,2024-01-01 00:00:00+00:00,2024-01-01 01:00:00+00:00,10,1,1,1,2024-01-02 00:00:00Z\n"
                 "f2,A,BR,2024-01-01 00:00:00+00:00,,ten,1,1,1,2024-01-02 00:00:00Z\n"
                 "f3,A,BR,yesterday,,10,1,1,1,2024-01-02 00:00:00Z\n")
    headers = list(REGISTRY_CSV_HEADERS)
    registry = write(tmp_path / "registry", a=",".join(headers) + "\n" + PERIOD.format(station="A") + "\n",
                     b=",".join([*headers[1:], headers[0]]) + "\n" + PERIOD.format(station="")[1:] + ",A\n")
    assert read_csv_deliveries(spark, registry, REGISTRY_RAW, REGISTRY_CSV_HEADERS).drop("line").distinct().count() == 1
    out = str(tmp_path / "warehouse")
    fact = build_from_csv(spark, lake, registry, out)
    assert [(r.object_id, r.size) for r in fact.collect()] == [("f1", 320)] * 2
    store = TableSet(spark, out)
    assert [r.reason for r in store.read_latest("quarantine_csv_lake").collect()] == ["bad_npts"]
    assert [r.filename for r in store.read_latest("quarantine_lake").collect()] == ["f3"]
    assert store.read_latest("dim_provider").select("network_name", "city", "locality").first() == ('Rede "Sul"', "Rio", "Praia")
