"""Hand-sized passages and registry built by the tests.

The plates, ids and times are made up for the tests. The first eight rows are
one vehicle driving 0001 -> 0002 -> 0003 -> 0001 -> 0002 -> 0004 -> 0005 -> 0001,
whose funnel from 0001 to 0002 converts 2 of 3; the rest hit range bounds, a
timestamp tie and a tie that only the low speed band breaks.
"""

import datetime as dt

from gantry.schema import CAMERA_SCHEMA, PASSAGE_SCHEMA

D = dt.date(2019, 1, 15)


def t(hms: str, day: int = 15) -> dt.datetime:
    h, m, s = map(int, hms.split(":"))
    return dt.datetime(2019, 1, day, h, m, s)


ROWS = [
    (D, "0001", "00011", "京A00001", t("08:00:00"), 59, "11", "03"),
    (D, "0002", "00021", "京A00001", t("08:02:00"), 60, "21", "05"),
    (D, "0003", "00031", "京A00001", t("08:04:00"), 89, "31", "07"),
    (D, "0001", "00012", "京A00001", t("08:20:00"), 90, "12", "04"),
    (D, "0002", "00021", "京A00001", t("08:30:00"), 119, "21", "05"),
    (D, "0004", "00041", "京A00001", t("09:00:00"), 120, "41", "01"),
    (D, "0005", "00051", "京A00001", t("09:10:00"), 260, "01", "03"),
    (D, "0001", "00011", "京A00001", t("09:20:00"), 0, "11", "03"),
    (D, "0001", "00011", "沪B00002", t("08:00:00"), 30, "11", "03"),
    (D, "0002", "00021", "沪B00002", t("08:10:00"), 130, "21", "05"),
    (D, "0001", "00011", "鲁C00003", t("00:00:00"), 45, "11", "03"),
    (D, "0003", "00031", "鲁C00003", t("08:05:00"), 70, "31", "07"),
    (D, "0005", "00052", "鲁C00003", t("08:10:01"), 10, "02", "04"),
]

REGISTRY = [
    ("0001", "00011"),
    ("0001", "00012"),
    ("0001", "00013"),
    ("0002", "00021"),
    ("0003", "00031"),
    ("0005", "00051"),
    ("0005", "00053"),
    ("0006", "00061"),
]


def passages(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else ROWS, PASSAGE_SCHEMA)


def cameras(spark, rows=None):
    return spark.createDataFrame(rows if rows is not None else REGISTRY, CAMERA_SCHEMA)
