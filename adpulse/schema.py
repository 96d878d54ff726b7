"""Layout of the ad-exchange event log and its device-ID namespaces.

The log is a flat record of 85 fields. Text lines carry the fields in this
order, and the typed Parquet log keeps the same column order, so a single
list drives both ingest and every report that reads the log.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 log fields in line order, with their stored types: 48 text columns,
# 25 integer columns and 12 double columns.
AD_LOG_LAYOUT: list[tuple[str, str]] = [
    ("sessionid", "string"), ("advertisersid", "int"), ("adorderid", "int"),
    ("adcreativeid", "int"), ("adplatformproviderid", "int"), ("sdkversion", "string"),
    ("adplatformkey", "string"), ("putinmodeltype", "int"), ("requestmode", "int"),
    ("adprice", "double"), ("adppprice", "double"), ("requestdate", "string"),
    ("ip", "string"), ("appid", "string"), ("appname", "string"), ("uuid", "string"),
    ("device", "string"), ("client", "int"), ("osversion", "string"), ("density", "string"),
    ("pw", "int"), ("ph", "int"), ("long", "string"), ("lat", "string"),
    ("provincename", "string"), ("cityname", "string"), ("ispid", "int"),
    ("ispname", "string"), ("networkmannerid", "int"), ("networkmannername", "string"),
    ("iseffective", "int"), ("isbilling", "int"), ("adspacetype", "int"),
    ("adspacetypename", "string"), ("devicetype", "int"), ("processnode", "int"),
    ("apptype", "int"), ("district", "string"), ("paymode", "int"), ("isbid", "int"),
    ("bidprice", "double"), ("winprice", "double"), ("iswin", "int"), ("cur", "string"),
    ("rate", "double"), ("cnywinprice", "double"), ("imei", "string"), ("mac", "string"),
    ("idfa", "string"), ("openudid", "string"), ("androidid", "string"),
    ("rtbprovince", "string"), ("rtbcity", "string"), ("rtbdistrict", "string"),
    ("rtbstreet", "string"), ("storeurl", "string"), ("realip", "string"),
    ("isqualityapp", "int"), ("bidfloor", "double"), ("aw", "int"), ("ah", "int"),
    ("imeimd5", "string"), ("macmd5", "string"), ("idfamd5", "string"),
    ("openudidmd5", "string"), ("androididmd5", "string"), ("imeisha1", "string"),
    ("macsha1", "string"), ("idfasha1", "string"), ("openudidsha1", "string"),
    ("androididsha1", "string"), ("uuidunknow", "string"), ("userid", "string"),
    ("iptype", "int"), ("initbidprice", "double"), ("adpayment", "double"),
    ("agentrate", "double"), ("lrate", "double"), ("adxrate", "double"),
    ("title", "string"), ("keywords", "string"), ("tagid", "string"),
    ("callbackdate", "string"), ("channelid", "string"), ("mediatype", "int"),
]

AD_LOG_FIELDS = len(AD_LOG_LAYOUT)
AD_LOG_COLUMNS = [name for name, _ in AD_LOG_LAYOUT]
NUMERIC_COLUMNS = [name for name, kind in AD_LOG_LAYOUT if kind != "string"]

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType()}
AD_LOG_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for name, kind in AD_LOG_LAYOUT]
)

# Device-ID columns in priority order with the namespace prefix each ID gets.
# Raw IDs come first, then their MD5 forms, then their SHA-1 forms; within each
# form androidid precedes openudid.
DEVICE_ID_PREFIXES: list[tuple[str, str]] = [
    ("imei", "IM#"), ("mac", "MC#"), ("idfa", "ID#"), ("androidid", "AD#"), ("openudid", "OU#"),
    ("imeimd5", "IMM#"), ("macmd5", "MCM#"), ("idfamd5", "IDM#"), ("androididmd5", "ADM#"),
    ("openudidmd5", "OUM#"),
    ("imeisha1", "IMS#"), ("macsha1", "MCS#"), ("idfasha1", "IDS#"), ("androididsha1", "ADS#"),
    ("openudidsha1", "OUS#"),
]
DEVICE_ID_COLUMNS = [name for name, _ in DEVICE_ID_PREFIXES]

# Labels stored as data in reports and tags.
UNKNOWN = "未知"
OTHER = "其他"
PHONE = "手机"
TABLET = "平板"
CHINA_MOBILE = "移动"
CHINA_TELECOM = "电信"
CHINA_UNICOM = "联通"

# Measure columns of every funnel (KPI) report, in report order.
KPI_COLUMNS = [
    "raw_requests", "valid_requests", "ad_requests", "bids", "wins",
    "cost", "spend", "impressions", "clicks",
]
