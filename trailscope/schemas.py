"""Schemas of the raw feed, of the parsed event record and of the trail."""

from pyspark.sql import types as T

S = T.StringType()

RESOURCE_ITEM = T.StructType([
    T.StructField("ResourceType", S),
    T.StructField("ResourceName", S),
])

# One delivered envelope, as an exporter writes it (file or table).
ENVELOPE = T.StructType([
    T.StructField("EventId", S),
    T.StructField("EventName", S),
    T.StructField("EventSource", S),
    T.StructField("EventTime", T.TimestampType()),
    T.StructField("Username", S),
    T.StructField("AccessKeyId", S),
    T.StructField("ReadOnly", S),
    T.StructField("Resources", T.ArrayType(RESOURCE_ITEM)),
    T.StructField("EventRecord", S),
    T.StructField("page_id", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
])

# A page file of an export: {"Events": [envelope, ...]} plus its page id and delivery time.
PAGE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("delivered_at", T.TimestampType()),
    T.StructField("Events", T.ArrayType(T.StructType(
        [f for f in ENVELOPE.fields if f.name not in ("page_id", "delivered_at")]))),
])

# The fields of the JSON event record that the trail keeps, parsed in one pass.
# Subtrees are read as strings, which keeps them as JSON text in their own key
# order.  Fields whose JSON type matters (managementEvent, and the identity with
# its session attributes) are variants, so a JSON true and the text "true" stay
# apart.  No field can fail to convert, so only text that is not a JSON object
# fails to parse.
RECORD = T.StructType([
    T.StructField("eventVersion", S),
    T.StructField("eventTime", S),
    T.StructField("awsRegion", S),
    T.StructField("sourceIPAddress", S),
    T.StructField("userAgent", S),
    T.StructField("errorCode", S),
    T.StructField("errorMessage", S),
    T.StructField("requestID", S),
    T.StructField("eventType", S),
    T.StructField("eventCategory", S),
    T.StructField("managementEvent", T.VariantType()),
    T.StructField("recipientAccountId", S),
    T.StructField("sharedEventID", S),
    T.StructField("vpcEndpointId", S),
    T.StructField("userIdentity", T.VariantType()),
    T.StructField("requestParameters", S),
    T.StructField("responseElements", S),
    T.StructField("additionalEventData", S),
    T.StructField("serviceEventDetails", S),
    T.StructField("tlsDetails", S),
    T.StructField("resources", S),
])

# Elements of the record's ``resources`` list.
RECORD_RESOURCES = T.ArrayType(T.StructType([
    T.StructField("ARN", S),
    T.StructField("accountId", S),
    T.StructField("type", S),
]))

# Columns of the trail, in order, with their types.
TRAIL_COLUMNS = [
    ("event_id", "string"), ("event_time", "timestamp"), ("event_date", "date"),
    ("event_time_epoch", "bigint"), ("event_name", "string"), ("event_source", "string"),
    ("region", "string"), ("user_agent", "string"), ("error_code", "string"),
    ("error_message", "string"), ("event_type", "string"), ("event_category", "string"),
    ("user_name", "string"), ("access_key_id", "string"), ("identity_type", "string"),
    ("principal_id", "string"), ("identity_arn", "string"), ("identity_account", "string"),
    ("invoked_by", "string"), ("issuer_name", "string"), ("issuer_arn", "string"),
    ("issuer_type", "string"), ("issuer_principal_id", "string"), ("issuer_account", "string"),
    ("request_id", "string"), ("shared_event_id", "string"), ("recipient_account_id", "string"),
    ("source_ip", "string"), ("vpc_endpoint_id", "string"), ("event_version", "string"),
    ("read_only", "boolean"), ("management_event", "boolean"), ("mfa_authenticated", "boolean"),
    ("include_all_instances", "boolean"), ("session_creation_date", "timestamp"),
    ("request_parameters", "string"), ("response_elements", "string"),
    ("additional_event_data", "string"), ("service_event_details", "string"),
    ("tls_details", "string"),
]
TRAIL_NAMES = [name for name, _ in TRAIL_COLUMNS]
TRAIL_KEY = ["event_id", "event_time"]
