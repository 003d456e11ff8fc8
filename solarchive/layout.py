"""Fixed vocabulary of the station-to-archive format and of the formatted feed files.

Everything here is plain data: key columns, measure names, missing-value codes, the
fixed-width record layout and the header-template record markers. Operators read
these tables instead of hard-coding names, so one layout drives both rendering and
validation.
"""

from __future__ import annotations

# The archive key: one archive per requested station, year and month.
KEY = ("station", "file_year", "file_month")

# Feed kinds and the folder that holds each under the formatted-files root.
FEED_FOLDERS = {"SD": "Solarimetricos", "MD": "Meteorologicos"}
DEFAULT_FEED_ROOT = "/data/formatted"

# Solar (SD) measures: global, direct, diffuse and long-wave, each as average,
# standard deviation, minimum and maximum, in the order the archive lists them.
SD_MEASURES = tuple(
    f"{quantity}_{stat}"
    for quantity in ("glo", "dir", "dif", "lw_calc")
    for stat in ("avg", "std", "min", "max")
)
# Meteorological (MD) measures: surface temperature, humidity and pressure.
MD_MEASURES = ("tp_sfc", "humid_sfc", "press")
MEASURES = SD_MEASURES + MD_MEASURES

# Measures printed with one decimal and their missing code.
FLOAT_MEASURES = ("glo_std", "dir_std", "dif_std", "lw_calc_std", "tp_sfc", "humid_sfc")
MISSING_FLOAT = -99.9
# Measures printed as integers and their missing code.
INT_MEASURES = (
    "glo_avg", "glo_min", "glo_max",
    "dir_avg", "dir_min", "dir_max",
    "dif_avg", "dif_min", "dif_max",
    "lw_calc_avg", "lw_calc_min", "lw_calc_max",
    "press",
)
MISSING_INT = -999

# Time and identity columns of a formatted feed file; never treated as measures.
TIME_FIELDS = ("acronym", "timestamp", "year", "day", "min")

# Field texts that mean "no value" in a formatted feed file.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NAN", "NULL", "null", "None", "<NA>")

# Minutes per day; the archive always has a one-minute step.
MINUTES_PER_DAY = 1440

# Record layout of the two archive lines of one minute: (field, width, kind).
# kind "int" prints a decimal integer, "f1" a double with one decimal, "blank"
# prints `width` spaces. Widths are minimums.
LINE1_LAYOUT = (
    ("day_of_month", 3, "int"),
    ("minute_of_day", 5, "int"),
    ("glo_avg", 7, "int"),
    ("glo_std", 6, "f1"),
    ("glo_min", 5, "int"),
    ("glo_max", 5, "int"),
    ("dir_avg", 7, "int"),
    ("dir_std", 6, "f1"),
    ("dir_min", 5, "int"),
    ("dir_max", 5, "int"),
)
LINE2_LAYOUT = (
    (None, 9, "blank"),
    ("dif_avg", 6, "int"),
    ("dif_std", 6, "f1"),
    ("dif_min", 5, "int"),
    ("dif_max", 5, "int"),
    ("lw_calc_avg", 7, "int"),
    ("lw_calc_std", 6, "f1"),
    ("lw_calc_min", 5, "int"),
    ("lw_calc_max", 5, "int"),
    ("tp_sfc", 9, "f1"),
    ("humid_sfc", 6, "f1"),
    ("press", 5, "int"),
)

# Header templates: record markers by line number; line 2 holds the stampable
# network id, month, year and version, printed in widths 3, 3, 5 and 3.
HEADER_MARKERS = (
    (1, "*U0001"),
    (4, "*U0002"),
    (13, "*U0003"),
    (15, "*U0004"),
    (27, "*U0007"),
    (35, "*U0008"),
    (76, "*U0009"),
    (81, "*U0100"),
)
HEADER_LINES = 81
BODY_MARKER = "*U0100"
MAX_LINE_LENGTH = 80

# Folder names that mark the start of a station tree in the collected-files listing.
COLLECTION_MARKERS = ("coleta", "historico", "coleta_manual", "garimpo")
LEGACY_MARKER = "coleta"
LEGACY_UNKNOWN_STATION = "desconhecido"

# File-name fragments that type a collected logger file.
FILE_TYPE_FRAGMENTS = (("_AMB", "MD"), ("_RAD", "SD"))
UNDEFINED_FILE_TYPE = "INDEFINIDO"

# Raw logger tables: column names of the logger header and their standard names.
LOGGER_NAME_MAP = (
    ("TIMESTAMP", "ts"),
    ("RECORD", "record"),
    ("Glo_Avg", "glo_avg"), ("Glo_Std", "glo_std"), ("Glo_Min", "glo_min"), ("Glo_Max", "glo_max"),
    ("Dir_Avg", "dir_avg"), ("Dir_Std", "dir_std"), ("Dir_Min", "dir_min"), ("Dir_Max", "dir_max"),
    ("Dif_Avg", "dif_avg"), ("Dif_Std", "dif_std"), ("Dif_Min", "dif_min"), ("Dif_Max", "dif_max"),
    ("Lw_Avg", "lw_calc_avg"), ("Lw_Std", "lw_calc_std"), ("Lw_Min", "lw_calc_min"), ("Lw_Max", "lw_calc_max"),
    ("AirTemp", "tp_sfc"),
    ("RelHum", "humid_sfc"),
    ("BaroPress", "press"),
)
LOGGER_HEADER_FIRST_FIELD = "TIMESTAMP"
LOGGER_NULL_TOKENS = ("", "NaN")
