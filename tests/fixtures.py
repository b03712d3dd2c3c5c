"""Small hand-made report rows placed on the thresholds of the reports (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from creditlens.sources.tables import REPORT_COLUMNS, USER_DIRECTORY_SCHEMA, USAGE_REPORTS_SCHEMA

AS_OF = dt.date(2024, 4, 30)

# Raw report lines (header order), including quoted ids, unparsable numbers, a NULL id and a
# future date.
EDGE_ROWS = [
    "2024-03-31,d-1.ann,IDE,1,10.25,60,Pro,false,0,1000,p1",
    "2024-04-23,d-1.ann,CLI,1,20,40,Power,true,5.5,2500,p1",
    "2024-04-22,'bob',IDE,20,30.5,1,Pro,false,0,1000,p1",
    "2024-03-31,cy,IDE,0,0.75,20,ProPlus,false,0,1000,p1",
    "2024-03-30,d-1.dee,PLUGIN,5,1,0,Pro,false,0,1000,p1",
    "2024-01-31,eve,CLI,4,2,19,Pro,false,0,1000,p1",
    "2024-01-30,fay,CLI,4,None,n/a,Pro,false,0,1000,p1",
    "2024-04-30,gus,IDE,0,1,1,Pro,false,0,1000,p1",
    "2024-04-30,'gus',CLI,1,1,12.7,Pro,false,0,1000,p1",
    "2024-05-01,,IDE,1,0.5,0,Pro,false,0,1000,p1",
]

# Directory entries: an empty user name, no names at all, an empty email list and a shared name.
EDGE_DIRECTORY = [
    ("ann", "ann.login", "Ann A", ["ann@example.com"]),
    ("bob", "", "Bob B", None),
    ("cy", None, None, ["cy@example.com", "x@example.com"]),
    ("dee", None, None, []),
    ("eve", "shared", None, None),
    ("gus", "shared", None, None),
]


def raw_rows(spark: SparkSession, lines=EDGE_ROWS):
    rows = []
    for line in lines:
        values = [v if v != "" else None for v in line.split(",")]
        assert len(values) == len(REPORT_COLUMNS)
        rows.append(tuple(values) + ("logs/1/user_report/r/2024/01/01/f.csv", dt.datetime(2024, 5, 2)))
    return spark.createDataFrame(rows, USAGE_REPORTS_SCHEMA)


def directory(spark: SparkSession):
    stamp = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([e + (stamp,) for e in EDGE_DIRECTORY], USER_DIRECTORY_SCHEMA)
