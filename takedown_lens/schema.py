"""Names, labels and declared schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw sheet tables, in workbook tab order (tab position 0-4).
SHEET_TABLES = (
    "infringing_urls",
    "source_urls",
    "telegram_findings",
    "social_findings",
    "app_findings",
)

# Sheet labels given by tab position 0-4 in positional mode.
SHEET_LABELS = (
    "Infringing_urls",
    "Source_urls",
    "Telegram",
    "SocialMediaPlatforms",
    "MobileApplications",
)
INFRINGING, SOURCE, TELEGRAM, SOCIAL, MOBILE = SHEET_LABELS

# Tab names read in name mode, compared with the lower-cased tab name;
# paired with SHEET_TABLES in the same order.
NAMED_TABS = (
    "enforcement_sheet_infringing",
    "enforcement_sheet_source",
    "telegram",
    "socialmediaplatforms",
    "mobileapplications",
)

# Status values that count as a completed takedown (exact text).
REMOVED_STATUSES = ("Approved", "Removed")
# The same values after lower-casing, for name mode.
REMOVED_STATUSES_NORMALISED = ("approved", "removed")

# Cell texts read as missing (the common spreadsheet-reader defaults),
# compared with the whole cell text.
PLACEHOLDER_TEXTS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Defaults filled into missing cells by the positional loader.
UNKNOWN = "Unknown"
DEFAULT_STATUS = "Pending"

# Channel status and types the Telegram view counts (exact text).
SUSPENDED = "Suspended"
CHANNEL_TYPES = ("Public", "Private")

WORKBOOKS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("byte_size", T.LongType()),
    T.StructField("tab_names", T.ArrayType(T.StringType())),
])

_COMMON = [
    T.StructField("file_id", T.LongType()),
    T.StructField("tab_pos", T.IntegerType()),
    T.StructField("tab_name", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("propertyname", T.StringType()),
    T.StructField("fixtures", T.StringType()),
    T.StructField("domainname", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("identification_timestamp", T.StringType()),
    T.StructField("matchday", T.StringType()),
]

_REMARKS = [T.StructField("remarks", T.StringType())]
_TELEGRAM = [
    T.StructField("views", T.StringType()),
    T.StructField("channelsubscribers", T.StringType()),
    T.StructField("channelstatus", T.StringType()),
    T.StructField("channeltype", T.StringType()),
    T.StructField("channelname", T.StringType()),
]
_SOCIAL = [
    T.StructField("posts", T.LongType()),
    T.StructField("engagement_rate", T.DoubleType()),
    T.StructField("accountname", T.StringType()),
]
_MOBILE = [
    T.StructField("appname", T.StringType()),
    T.StructField("downloads", T.LongType()),
]

RAW_SCHEMAS = {
    "infringing_urls": T.StructType(_COMMON + _REMARKS),
    "source_urls": T.StructType(_COMMON + _REMARKS),
    "telegram_findings": T.StructType(_COMMON + _TELEGRAM),
    "social_findings": T.StructType(_COMMON + _SOCIAL),
    "app_findings": T.StructType(_COMMON + _MOBILE),
}

# Raw cell columns after the common key columns, in output order; each is
# present in some sheet tables and null in the others.
RAW_CELL_COLUMNS = (
    "propertyname", "fixtures", "domainname", "url", "status",
    "identification_timestamp", "matchday", "views", "channelsubscribers",
    "channelstatus", "channeltype", "channelname", "posts", "engagement_rate",
    "accountname", "appname", "downloads", "remarks",
)

RAW_CELL_TYPES = {
    f.name: f.dataType
    for schema in RAW_SCHEMAS.values()
    for f in schema.fields
}

# Raw header to cleaned column name for the findings table.
CLEAN_NAMES = {
    "propertyname": "property",
    "fixtures": "fixture",
    "domainname": "domain",
    "url": "url",
    "status": "status",
    "matchday": "matchday",
    "views": "views",
    "channelsubscribers": "subscribers",
    "channelstatus": "channel_status",
    "channeltype": "channel_type",
    "channelname": "channel_name",
    "posts": "posts",
    "engagement_rate": "engagement_rate",
    "accountname": "account_name",
    "appname": "app_name",
    "downloads": "downloads",
    "remarks": "remarks",
}

FINDINGS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("property", T.StringType()),
    T.StructField("fixture", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("identified_at", T.TimestampNTZType()),
    T.StructField("matchday", T.StringType()),
    T.StructField("views", T.StringType()),
    T.StructField("subscribers", T.StringType()),
    T.StructField("channel_status", T.StringType()),
    T.StructField("channel_type", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("posts", T.LongType()),
    T.StructField("engagement_rate", T.DoubleType()),
    T.StructField("account_name", T.StringType()),
    T.StructField("app_name", T.StringType()),
    T.StructField("downloads", T.LongType()),
    T.StructField("remarks", T.StringType()),
])
FINDINGS_COLUMNS = tuple(f.name for f in FINDINGS_SCHEMA.fields)

NORMALISED_COLUMNS = ("file_id", "sheet", "row_no") + RAW_CELL_COLUMNS
