"""Table layouts shared by the jobs: visits, the orders mart, the mailing report and statistics."""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 visit fields, in the order the web-analytics log export delivers them.
VISIT_FIELDS = (
    "clientID",
    "counterUserIDHash",
    "visitID",
    "date",
    "lastsignTrafficSource",
    "lastsignAdvEngine",
    "UTMMedium",
    "UTMSource",
    "UTMCampaign",
    "goalsID",
    "goalsSerialNumber",
    "productsBrand",
    "productsCategory1",
    "productsCategory2",
    "productsID",
    "productsName",
    "productsPrice",
    "productsPurchaseID",
    "productsQuantity",
    "productsVariant",
    "purchaseID",
    "purchaseAffiliation",
    "purchaseProductQuantity",
    "purchaseRevenue",
    "purchaseDateTime",
)

# Every field name in a log header line carries this prefix.
LOG_HEADER_PREFIX = "ym:s:"

ID = T.DecimalType(20, 0)

VISITS_SCHEMA = T.StructType(
    [
        T.StructField("clientID", ID),
        T.StructField("counterUserIDHash", ID),
        T.StructField("visitID", ID),
        T.StructField("date", T.DateType()),
        T.StructField("lastsignTrafficSource", T.StringType()),
        T.StructField("lastsignAdvEngine", T.StringType()),
        T.StructField("UTMMedium", T.StringType()),
        T.StructField("UTMSource", T.StringType()),
        T.StructField("UTMCampaign", T.StringType()),
        T.StructField("goalsID", T.ArrayType(T.LongType())),
        T.StructField("goalsSerialNumber", T.ArrayType(T.LongType())),
        T.StructField("productsBrand", T.ArrayType(T.StringType())),
        T.StructField("productsCategory1", T.ArrayType(T.StringType())),
        T.StructField("productsCategory2", T.ArrayType(T.StringType())),
        T.StructField("productsID", T.ArrayType(T.StringType())),
        T.StructField("productsName", T.ArrayType(T.StringType())),
        T.StructField("productsPrice", T.ArrayType(T.DoubleType())),
        T.StructField("productsPurchaseID", T.ArrayType(T.StringType())),
        T.StructField("productsQuantity", T.ArrayType(T.LongType())),
        T.StructField("productsVariant", T.ArrayType(T.StringType())),
        T.StructField("purchaseID", T.ArrayType(T.StringType())),
        T.StructField("purchaseAffiliation", T.ArrayType(T.StringType())),
        T.StructField("purchaseProductQuantity", T.ArrayType(T.LongType())),
        T.StructField("purchaseRevenue", T.ArrayType(T.DoubleType())),
        T.StructField("purchaseDateTime", T.ArrayType(T.TimestampNTZType())),
    ]
)

VISIT_ID_FIELDS = ("clientID", "counterUserIDHash", "visitID")
VISIT_STRING_FIELDS = tuple(
    f.name for f in VISITS_SCHEMA.fields if isinstance(f.dataType, T.StringType)
)
VISIT_ARRAY_FIELDS = tuple(
    f.name for f in VISITS_SCHEMA.fields if isinstance(f.dataType, T.ArrayType)
)

# Product categories counted by the orders mart, in mart column order. Names are case-sensitive.
TRACKED_CATEGORIES = (
    "ticket",
    "seat",
    "meal",
    "luggage",
    "alfaInsurance",
    "sealineInsurance",
    "alfaHealth",
    "sberhealth",
    "aeroexpress",
    "pets",
    "sportEquipment",
    "weapon",
    "packing",
    "businessLounge",
    "autoCheckin",
    "smsNotifications",
    "timeToThink",
    "unaccompaniedMinor",
)

TICKET = "ticket"

MART_KEY = ("PaymentID", "PNR", "LastName")


def mart_schema(categories=TRACKED_CATEGORIES, id_type=ID) -> T.StructType:
    """Layout of the orders mart: ids, key parts, traffic, one count per category, route and time."""
    return T.StructType(
        [
            T.StructField("visitID", id_type),
            T.StructField("clientID", id_type),
            T.StructField("PNR", T.StringType()),
            T.StructField("LastName", T.StringType()),
            T.StructField("PaymentID", T.StringType()),
            T.StructField("TrafficSource", T.StringType()),
            T.StructField("UTMSource", T.StringType()),
            T.StructField("UTMCampaign", T.StringType()),
        ]
        + [T.StructField(c, T.LongType()) for c in categories]
        + [
            T.StructField("Revenue", T.DoubleType()),
            T.StructField("departure", T.StringType()),
            T.StructField("arrival", T.StringType()),
            T.StructField("tariff", T.StringType()),
            T.StructField("type", T.StringType()),
            T.StructField("purchaseDate", T.DateType()),
            T.StructField("purchaseTime", T.StringType()),
        ]
    )


MART_COLUMNS = tuple(mart_schema().fieldNames())

# The 37 columns of the e-mail campaign report, in file order.
REPORT_COLUMNS = (
    "ReportDate",
    "ReportMessageName",
    "ReportMessageLink",
    "ReportSubject",
    "ReportRevenue",
    "ReportOrders",
    "ReportMessagesTotal",
    "ReportSends",
    "ReportDelivered",
    "ReportDeliveryRate",
    "ReportOpens",
    "ReportOpenRate",
    "ReportClicks",
    "ReportClickRate",
    "ReportCTOR",
    "ReportConversions",
    "ReportConversionRate",
    "ReportConversionsRevenue",
    "ReportAverageOrderValue",
    "ReportConversionRevenuePerRecipient",
    "ReportUnsubscribes",
    "ReportUnsubscribeRate",
    "ReportSpam",
    "ReportSpamRate",
    "ReportBounced",
    "ReportBounceRate",
    "ReportStartDate",
    "ReportChannel",
    "ReportCampaign",
    "ReportCategory",
    "ReportMailingId",
    "ReportTemplate",
    "ReportFolder",
    "ReportTags",
    "ReportBrand",
    "ReportHeatMap",
    "ReportMailingVariantNum",
)

# Rate, conversion and metadata columns the mailing job drops.
REPORT_DROPPED = (
    "ReportOrders",
    "ReportMessagesTotal",
    "ReportDeliveryRate",
    "ReportOpenRate",
    "ReportClickRate",
    "ReportCTOR",
    "ReportConversionRate",
    "ReportUnsubscribeRate",
    "ReportSpamRate",
    "ReportBounceRate",
    "ReportConversions",
    "ReportConversionsRevenue",
    "ReportAverageOrderValue",
    "ReportConversionRevenuePerRecipient",
    "ReportSpam",
    "ReportBounced",
    "ReportTemplate",
    "ReportFolder",
    "ReportTags",
    "ReportBrand",
    "ReportHeatMap",
    "ReportMailingVariantNum",
)

# Names given, by position, to the 15 report columns that remain after the drop.
MAILING_STATS_NAMES = (
    "date",
    "mailing_name",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "send",
    "delivered",
    "opened",
    "clicked",
    "unsubscribed",
    "start_date",
    "channel",
    "campaign",
    "category",
    "mailing_id",
)

# The report counters the mailing job keeps, and the statistics columns they become.
REPORT_COUNTERS = {
    "ReportSends": "send",
    "ReportDelivered": "delivered",
    "ReportOpens": "opened",
    "ReportClicks": "clicked",
    "ReportUnsubscribes": "unsubscribed",
}

MAILING_STATS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("mailing_name", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("send", T.LongType()),
        T.StructField("delivered", T.LongType()),
        T.StructField("opened", T.LongType()),
        T.StructField("clicked", T.LongType()),
        T.StructField("unsubscribed", T.LongType()),
        T.StructField("start_date", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("mailing_id", T.StringType()),
    ]
)
