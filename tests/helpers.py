"""Small source tables built by the tests, in the layout of the real files."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from patrolstat.sources.crime import CRIME_COLUMNS

HIST_COLUMNS = [c for c in CRIME_COLUMNS if c != "crm_cd_2"]
RECENT_COLUMNS = [
    "dr_no", "lat", "lon", "date_occ", "time_occ", "date_rptd", "area", "area_name",
    "rpt_dist_no", "crm_cd", "crm_cd_desc", "crm_cd_1", "crm_cd_2", "premis_cd",
    "premis_desc", "location", "cross_street", "vict_age", "vict_sex", "vict_descent",
    "weapon_used_cd", "weapon_desc", "status", "status_desc", "mocodes",
]


def crime_rows(rows: list[dict], columns: list[str]) -> list[tuple]:
    """Full-width text rows from partial dicts; missing fields get a filler or NULL."""
    filler = {"area": "01", "area_name": "Central", "crm_cd": "624", "crm_cd_1": "624",
              "crm_cd_desc": "BATTERY - SIMPLE ASSAULT", "location": "100  MAIN ST",
              "rpt_dist_no": "0101", "part_1_2": "1", "status": "IC", "status_desc": "Invest Cont",
              "date_rptd": "01/10/2020 12:00:00 AM"}
    out = []
    for r in rows:
        out.append(tuple(r.get(c, filler.get(c)) for c in columns))
    return out


def write_tables(
    spark: SparkSession,
    folder: str,
    hist: list[dict],
    recent: list[dict],
    stations: list[tuple] | None = None,
    blocks: list[tuple] | None = None,
    income: list[tuple] | None = None,
) -> str:
    """Writes a data folder with the five source tables as Parquet."""
    os.makedirs(folder, exist_ok=True)
    text = lambda cols: ", ".join(f"`{c}` string" for c in cols)
    spark.createDataFrame(crime_rows(hist, HIST_COLUMNS), text(HIST_COLUMNS)).write.parquet(
        f"{folder}/crime_hist.parquet"
    )
    spark.createDataFrame(crime_rows(recent, RECENT_COLUMNS), text(RECENT_COLUMNS)).write.parquet(
        f"{folder}/crime_recent.parquet"
    )
    spark.createDataFrame(
        stations or [],
        "fid bigint, division string, location string, prec bigint, x string, y string",
    ).write.parquet(f"{folder}/police_stations.parquet")
    features = "array<struct<type:string,id:bigint,properties:struct<objectid:bigint,ct20:string,bg20:string,cb20:string,ctcb20:string,feat_type:string,city:string,comm:string,zcta20:string,housing20:bigint,pop20:bigint,shape_area:double>,geometry:struct<type:string,coordinates:array<array<array<double>>>>>>"
    docs = []
    for doc_id, feats in blocks or []:
        fs = []
        for oid, zcta, pop in feats:
            props = (oid, "1000", "1", "1000", "10001000", "Land", "City", "Comm", zcta, 10, pop, 1.5)
            fs.append(("Feature", oid, props, ("Polygon", [[[-118.0, 34.0], [-118.1, 34.0], [-118.0, 34.1]]])))
        docs.append((doc_id, "FeatureCollection", f"doc{doc_id}", fs))
    spark.createDataFrame(docs, f"doc_id bigint, type string, name string, features {features}").write.parquet(
        f"{folder}/census_blocks.parquet"
    )
    spark.createDataFrame(
        income or [], "zip_code string, community string, estimated_median_income string"
    ).write.parquet(f"{folder}/income_zip.parquet")
    return folder
